"""Quality rules as a short-circuit cascade.

Every rule is timed and counted on a sample of the documents.  The rules then
run in order of rejections per second, and a document leaves at the first rule
that rejects it, so the expensive rules see few documents.  The verdict does
not depend on the order.

Defined results: a null text counts as an empty one; an empty table gives an
empty result; repeated rows are judged one by one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateledger.llm.common import ASCII_SPACE, free_name

SYMBOLS = "#*$%&|<>"


class Measures:
    """Figures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, ASCII_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return self.text.count("\n") + 1

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split("\n") if x.strip(ASCII_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more."""
        w = self.words
        first: dict[tuple, int] = {}
        inside = bytearray(len(w))
        for i, gram in enumerate(zip(w, w[1:], w[2:])):
            j = first.setdefault(gram, i)
            if j != i:
                inside[i:i + 3] = inside[j:j + 3] = b"\1\1\1"
        return inside.count(1)

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(str.isupper, self.text))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


#: Rules that reject a text outright, whatever the others say.
BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeats_itself", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)

RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("capitals", lambda m: 10 * m.n_capitals > 3 * m.word_chars),
    Rule("stutters", lambda m: 20 * m.n_stutters > m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 3 * m.n_lines),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
)


def measure_rules(documents: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000,
                  seed: int = 7) -> dict[str, tuple[float, float]]:
    """Mean seconds and share of rejections of each rule, on about ``sample_rows`` documents."""
    n = documents.count()

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits, seen = [0.0] * len(rules), [0] * len(rules), 0
        for b in batches:
            for text in b.column(0).to_pylist():
                seen += 1
                for i, rule in enumerate(rules):
                    start = time.perf_counter()
                    hits[i] += rule.rejects(Measures(text))
                    spent[i] += time.perf_counter() - start
        yield pa.RecordBatch.from_pydict({"rule": [r.name for r in rules], "seconds": spent,
                                          "rejected": hits, "seen": [seen] * len(rules)})

    sample = documents.select("text").sample(min(1.0, sample_rows / max(n, 1)), seed)
    figures = (sample.mapInArrow(trial, "rule string, seconds double, rejected long, seen long")
               .groupBy("rule").agg(F.sum("seconds"), F.sum("rejected"), F.sum("seen")).collect())
    return {r[0]: (r[1] / max(r[3], 1), r[2] / max(r[3], 1)) for r in figures}


def cascade_order(rules: Sequence[Rule], figures: dict[str, tuple[float, float]]) -> list[Rule]:
    """Rules by rejections per second of work, most first; ties and unmeasured rules keep their order."""
    def gain(rule: Rule) -> float:
        seconds, rejected = figures.get(rule.name, (1.0, 0.0))
        return rejected / max(seconds, 1e-9)

    return sorted(rules, key=gain, reverse=True)


def first_rejection(measures: Measures, rules: Sequence[Rule]) -> str | None:
    """Name of the first rule that rejects the text, or null."""
    return next((r.name for r in rules if r.rejects(measures)), None)


def rejected_by(text: Column, rules: Sequence[Rule]) -> Column:
    """The rule that rejects a text (null: none), evaluating ``rules`` in order up to that one."""
    @F.arrow_udf("string")
    def verdict(texts: pa.Array) -> pa.Array:
        return pa.array([first_rejection(Measures(t), rules) for t in texts.to_pylist()], pa.string())

    return verdict(text)


def keep_good(documents: DataFrame, base: Sequence[Rule] = BASE_RULES,
              rules: Sequence[Rule] = RULES) -> DataFrame:
    """Documents that no rule rejects, with all their columns."""
    every = [*base, *rules]
    order = cascade_order(every, measure_rules(documents, every))
    flag = free_name(documents, "rejected_by")
    return documents.withColumn(flag, rejected_by(F.col("text"), order)).filter(F.col(flag).isNull()).drop(flag)


REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean")


def quality_report(documents: DataFrame, base: Sequence[Rule] = BASE_RULES,
                   rules: Sequence[Rule] = RULES) -> DataFrame:
    """Base figures of every document and the verdict of the cascade.

    Documents that fail a base rule do not enter the cascade.
    """
    order = cascade_order(rules, measure_rules(documents, rules))
    fields = [f.split() for f in REPORT.split(", ")]

    @F.arrow_udf(f"struct<{', '.join(f'{n}: {t}' for n, t in fields)}>")
    def report(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            m = Measures(t)
            failed = first_rejection(m, base) is not None
            rows.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed,
                         not failed and first_rejection(m, order) is None))
        columns = list(zip(*rows)) or [()] * len(fields)
        types = {"long": pa.int64(), "boolean": pa.bool_()}
        return pa.StructArray.from_arrays(
            [pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    return documents.select("doc_id", report("text").alias("r")).select("doc_id", "r.*")
