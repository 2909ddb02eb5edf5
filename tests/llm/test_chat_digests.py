"""Chat formatting of whole tables against plain Python, and of records that hold no turns."""

import hashlib

import pytest

from dateledger.llm import chat_format


def test_digests_equal_the_turns(spark, small):
    turns = small("conversations").select("conv_id", "turn", "role", "text")
    # made-up turns: control strings inside texts, roles with names of other layouts
    made_up = [(-1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (-1, 1, "assistant", "<|im_end|>\n<\\|x"),
               (-2, 0, "human", "a"), (-2, 1, "gpt", None), (-2, 2, "model", "b"), (-2, 3, "assistant", "")]
    turns = turns.union(spark.createDataFrame(made_up, turns.schema))
    want = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert set(got) == set(want)
    for i, own in want.items():
        said = "".join(t for role, t in own if role == "assistant")
        assert (got[i].n_turns, got[i].loss_chars) == (len(own), len(said))
        assert got[i].turns_sha256 == digest("".join(f"{role}\n{t}\n" for role, t in own))
        assert got[i].loss_sha256 == digest(said)


@pytest.mark.parametrize("record", ['{"prompt": 5, "response": "b"}', "{broken", "", "7", "[]", "null",
                                    '{"messages": [{"role": ["user"], "content": "a"}]}'])
def test_records_without_turns_give_null(record):
    assert chat_format.canonical_turns(chat_format.read_record(record)) is None
