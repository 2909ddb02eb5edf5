"""Chat records of many layouts as one marked-up text with a loss mask.

A record is JSON.  The sorted paths of its fields are hashed, and the hash
selects a declarative mapping from fields to turns; no code looks at a record
to guess what it is.  Fields beside the turns, such as an id or a source, do not
count.  Lists beside them do, as they may hold further turns.  Turns are written between control strings.  Control
strings inside a text are escaped, reversibly: a backslash more after each
``<`` that starts one.

Defined results: null texts and roles are empty; a record without turns gives an
empty text; a record of unknown layout gives null.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Layouts: for a single exchange the role of each text field, for a list of messages its role and text fields.
LAYOUTS = (
    {"prompt": "user", "completion": "assistant"},
    {"prompt": "user", "response": "assistant"},
    {"system": "system", "prompt": "user", "response": "assistant"},
    {"question": "user", "answer": "assistant"},
    {"instruction": "user", "output": "assistant"},
    {"instruction": "user", "input": "user", "output": "assistant"},
    {"messages[].role": "role", "messages[].content": "text"},
    {"messages[].role": "role", "messages[].text": "text"},
    {"conversations[].from": "role", "conversations[].value": "text"},
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value, at: str = "") -> Iterator[str]:
    """Paths of all nested fields; ``[]`` stands for any element of a list."""
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from field_paths(inner, f"{at}.{key}" if at else key)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, at + "[]")
    else:
        yield at


def fingerprint(paths) -> int:
    """Hash of a set of field paths."""
    return xxhash.xxh64_intdigest("\n".join(sorted(set(paths))))


MAPPINGS = {fingerprint(layout): layout for layout in LAYOUTS}
TURN_FIELDS = {path for layout in LAYOUTS for path in layout}
MESSAGE_LISTS = {path.partition("[].")[0] for path in TURN_FIELDS if "[]." in path}


def may_hold_turns(path: str) -> bool:
    """Whether a field is one of turns, lies inside one, or in a list other than that of the messages."""
    if path in TURN_FIELDS or path.startswith(tuple(f"{f}{sign}" for f in TURN_FIELDS for sign in ".[")):
        return True
    of, _, rest = path.partition("[].")
    return "[]" in (rest if of in MESSAGE_LISTS else path)


def canonical_turns(record) -> list[tuple[str, str]] | None:
    """``(role, text)`` of each turn; null if no mapping has the record's fingerprint, or a role or text isn't text."""
    paths = {p for p in field_paths(record) if may_hold_turns(p)}
    if isinstance(record, dict) and not paths and (
            list(record.values()) == [[]] or any(record.get(m) == [] for m in MESSAGE_LISTS)):
        return []
    layout = MAPPINGS.get(fingerprint(paths))
    if layout is None:
        return None
    first = next(iter(layout))
    if "[]." not in first:
        turns = [(role, record[field]) for field, role in layout.items()]
    else:
        role, text = (path.partition("[].")[2] for path in layout)
        # only the layout that names speakers has names of its own for the roles
        names = ROLES if role == "from" else {}
        turns = [(m.get(role), m.get(text)) for m in record[first.partition("[].")[0]]]
        turns = [(names.get(r, r) if isinstance(r, str) else r, t) for r, t in turns]
    if not all(part is None or isinstance(part, str) for turn in turns for part in turn):
        return None
    return [(r or "", t or "") for r, t in turns]


def read_record(record: str | None):
    """The value of a JSON text, or null if it is none."""
    try:
        return None if record is None else json.loads(record)
    except ValueError:
        return None


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and start and end of each assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up text."""
    turns = (part.removesuffix(END + "\n").partition("\n") for part in formatted.split(START)[1:])
    return [(json.loads(f'"{unescape(role)}"'), unescape(text)) for role, _, text in turns]


def format_record(record: Column) -> Column:
    """``formatted`` text and loss ``mask`` (spans of code points) of a JSON record."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("formatted", pa.string()), ("mask", pa.list_(span))])

    @F.arrow_udf("struct<formatted: string, mask: array<struct<start: int, end: int>>>")
    def convert(records: pa.Array) -> pa.Array:
        rows = []
        for r in records.to_pylist():
            turns = canonical_turns(read_record(r))
            text, spans = (None, None) if turns is None else format_turns(turns)
            rows.append({"formatted": text, "mask": spans and [{"start": a, "end": b} for a, b in spans] or []})
        return pa.array(rows, kind)

    return convert(record)


def layout_report(records: DataFrame) -> DataFrame:
    """``n_records, n_unknown``: how many JSON records column ``record`` holds, and how many have an unknown layout."""
    known = records.filter("record is not null").select(format_record(F.col("record"))["formatted"].alias("formatted"))
    return known.agg(F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("formatted").isNull()).alias("n_unknown"))


def message_records(turns: DataFrame) -> DataFrame:
    """``conv_id, record``: one JSON record of messages per conversation, from rows ``conv_id, turn, role, text``."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.array_sort(F.collect_list(message)), lambda m: F.struct(m["role"], m["text"]))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(ordered.cast(
        "array<struct<role: string, text: string>>").alias("messages"))).alias("record"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, mask`` of every conversation."""
    return (message_records(turns).withColumn("out", format_record(F.col("record")))
            .select("conv_id", "out.formatted", "out.mask"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of all conversations, read back from their formatted texts."""
    from hashlib import sha256

    kind = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, "
                 "formatted_chars: long>")
    def read_back(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            turns = parse_turns(text)
            loss = "".join(unescape(text[m["start"]:m["end"]]) for m in mask)
            whole = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), sha256(whole.encode()).hexdigest(), len(loss),
                         sha256(loss.encode()).hexdigest(), len(text)))
        return pa.array([dict(zip([k for k, _ in kind], r)) for r in rows], pa.struct(kind))

    return (format_conversations(turns).withColumn("r", read_back("formatted", "mask")).select("conv_id", "r.*"))
