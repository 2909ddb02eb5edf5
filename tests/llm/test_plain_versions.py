"""Text operators against plain Python on random small tables with nulls, blanks and repeats."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from dateledger.llm import decontaminate, line_dedup, quality_rules, warc

BLANKS = "\x20\x09\x0b\x0c\x0d"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def documents(spark):
    """Texts of lines from a small pool in varying case and padding, and the same as a table."""
    r = random.Random(5)
    pool = ["", " ", "ÄÖ É" * 10, "x" * 39, "x" * 40, "#tag & more | of <it>", "\x1c" + "sep" * 14, "one two three four one two three"]
    pool += [" ".join(r.choices("Alpha beta GAMMA delta É 7 $".split(), k=r.randrange(1, 20))) for _ in range(12)]

    def line():
        text = r.choice(pool)
        return r.choice(["", *BLANKS]) + r.choice([text, text.lower(), text.upper()]) + r.choice(["", *BLANKS])

    texts = {i: "\n".join(line() for _ in range(r.choice([0, 1, 3, 12]))) for i in r.sample(range(-50, 500), 90)}
    texts |= {900: None, 901: "\n\n", 902: "\n".join([pool[4]] * 3000)}
    return texts, spark.createDataFrame([(*t, "x") for t in texts.items()], "doc_id long, text string, line string")


def test_line_dedup(documents):
    texts, table = documents
    key = lambda line: lower(line.strip(BLANKS + "\n"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert sum(n for _, n, _ in want.values()) > 50
    got = line_dedup.line_report(table).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_quality_figures(documents):
    texts, table = documents
    want = {}
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {n + k for n, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                   len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    got = quality_rules.quality_report(table).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert {r[0]: tuple(r)[1:-1] for r in got} == want and len(got) == len(want)
    assert not any(r.kept and r.base_failed for r in got)


def least_edits(item, text):
    """Edits between the item and the part of the text nearest to it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_decontamination_in_blocks(spark):
    r = random.Random(6)
    letters = lambda n: "".join(r.choices("abcd ", k=n)).strip() or "a"
    items = {i: letters(r.randrange(8, 45)) for i in range(14)} | {20: None, 21: "  "}

    def damaged(text):
        for _ in range(r.randrange(5)):
            at = r.randrange(len(text) + 1)
            text = text[:at] + r.choice(["", "a", "B"]) + text[at + r.randrange(2):]
        return text

    texts = {i: letters(30) + damaged(items[r.randrange(14)]) + letters(r.randrange(60)) for i in range(80)} | {90: None, 91: ""}
    want = set()
    for i, text in texts.items():
        for n, item in items.items():
            a, b = decontaminate.level(item), decontaminate.level(text)
            if a and b and (edits := least_edits(a, b)) <= int(len(a) * 0.15):
                want.add((i, n, edits))
    assert len({e for *_, e in want}) > 3
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert len(list(decontaminate.item_blocks(benchmark, 5))) >= 3
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    hits = table.select("doc_id", decontaminate.contained_items(table["text"], benchmark, 0.15, block_items=5).alias("hits"))
    got = [(row.doc_id, h.item_id, h.edits) for row in hits.collect() for h in row.hits]
    assert set(got) == want and len(got) == len(want)


def test_a_worker_builds_the_search_of_each_block_once():
    blocks = [[(1, "one")], [(2, "two")], [(3, "three")]]
    first = [decontaminate.finder("run", n, items, 0.05) for n, items in enumerate(blocks)]
    assert all(a is decontaminate.finder("run", n, blocks[n], 0.05) for n, a in enumerate(first))
    assert decontaminate.finder("next", 0, blocks[0], 0.05) is not first[0]
    assert list(decontaminate._finders) == [("next", 0)]


def test_archived_pages(spark):
    r = random.Random(7)
    pages = {i: r.choice([None, "", "<p>é</p>", "<p>same</p>" * 50, f"<p>{i}</p>"]) for i in r.sample(range(1000), 60)}
    payload = {i: (html or "").encode() for i, html in pages.items()}
    latest = {}
    for i in sorted(pages):
        latest[payload[i]] = i
    want = {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                *(("response", None) if latest[p] == i else ("revisit", latest[p]))) for i, p in payload.items()}
    table = spark.createDataFrame([(i, f"http://page.example/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    got = warc.archive_round_trip(table).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert {row[0]: tuple(row)[1:] for row in got} == want and len(got) == len(want)
