"""What each filter removes, for every order in which the filters can run.

Per part of the corpus, documents are counted by the set of filters they fail: at
most ``2 ** filters`` cells.  A walk over all subsets of filters in Gray-code order
switches one filter at a time; each cell keeps how many active filters it fails, so
a switch only touches the cells that fail this filter.  The survivors of each subset
are stored, and every step of every order is the difference of two of them.

A copy is a document whose text an earlier one (of smaller id) has, anywhere in the
corpus.  Copies are told apart without a join: a cell's copies are all its documents
less those that are first with their text.

Defined results: null texts are empty, and so equal to each other.  A null part is the
empty string.  Documents without a label count as neither good nor toxic.  If rows
repeat an id and a text, one of them is the first and the others are copies.  An
empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateledger.llm.common import save_table

COUNTS = ["documents", "good", "toxic"]
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: str = "text") -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, many capitals, special signs."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(t, r"[ \t\n\x0B\f\r]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(t, F.lit("[A-Z]")) > 2 * F.char_length(t),
        "D": t.rlike(r"[#$%&*|]"),
    }


def failure_cells(documents: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents by the filters they fail.

    Bit ``i`` of the mask is the filter at place ``i``; the bit after the last one marks copies.
    """
    mask = reduce(lambda a, b: a + b, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())], F.lit(0))
    marks = labels.groupBy("doc_id").agg(
        *(F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = documents.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
        F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("same"))
    rows = save_table(rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failures")

    count = [F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    every = rows.groupBy("part", "mask").agg(*count)
    first = (rows.groupBy("same").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("row"))
             .select("row.*").groupBy("part", "mask").agg(*count))
    copies = F.col("mask") + (1 << len(filters))
    return (first.union(every.withColumn("mask", copies))
            .union(first.select("part", copies, *(-F.col(c) for c in COUNTS)))
            .groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS)))


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Rows of ``counts`` summed over the cells that pass, for every subset of active filters."""
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = running = counts.sum(axis=0)
    failing = np.zeros(len(masks), int)
    subset = 0
    for step in range(1, 1 << filters):
        switched = (step & -step).bit_length() - 1
        subset ^= 1 << switched
        touched = np.flatnonzero(masks >> switched & 1)
        if subset >> switched & 1:
            running = running - counts[touched[failing[touched] == 0]].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + counts[touched[failing[touched] == 0]].sum(axis=0)
        states[subset] = running
    return states


def order_steps(states: np.ndarray, names: str) -> dict[str, list]:
    """One row for each step of each order of the filters, from the survivors of all subsets."""
    every = len(states) - 1
    out: dict[str, list] = {c: [] for c in ["filter_order", "step", *FIGURES]}
    total = dict.fromkeys(range(len(names)), 0)
    places = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            lost = states[before] - states[before | 1 << i]
            fails = states[0] - states[1 << i]
            alone = states[every ^ 1 << i] - states[every]
            before |= 1 << i
            row = ["".join(names[j] for j in order), step, states[before][0], lost[0], fails[0] - lost[0], alone[0],
                   lost[1], lost[2]]
            for column, value in zip(out.values(), row):
                column.append(value)
            total[i] += lost[0]
            places.append(i)
    out["shapley"] = [total[i] for i in places]
    return out


def audit(documents: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E",
          part: str = "source") -> DataFrame:
    """``part, filter_order, step`` and the counts of each step, for all orders of the filters.

    ``filters`` maps one letter to the condition under which a document fails, ``copies``
    is the letter of the filter that removes copies.  The result has ``n! * n`` rows per
    part, so ``n`` should stay below seven or so.
    """
    filters = text_filters() if filters is None else filters
    names = "".join(filters) + copies
    if len(names) != len(filters) + 1 or len(set(names)) != len(names):
        raise ValueError("filters need different names of one letter")
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in FIGURES)

    def steps(cells: pa.Table) -> pa.Table:
        counts = np.stack([cells[c].to_numpy() for c in COUNTS], axis=1)
        out = order_steps(survivors(cells["mask"].to_numpy(), counts, len(names)), names)
        types = [pa.string(), pa.int32(), *[pa.int64()] * len(FIGURES)]
        columns = [pa.array(values, t) for values, t in zip(out.values(), types)]
        return pa.table([pa.repeat(cells["part"][0], len(columns[0])), *columns], ["part", *out])

    return failure_cells(documents, labels, filters, part).groupBy("part").applyInArrow(steps, schema)
