"""Live bad-response streaks: the state of each fetch session, kept between batches.

A session's good and bad responses are held in blocks of ``BLOCK`` sequence
numbers, and for every block the streak at its end.  New responses read and write
only the blocks they fall in, and those after them whose streak they change.  So a
batch costs what it brings, however long the session is, and late responses and
gaps are counted in their place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

BLOCK = 10_000

GOOD, BAD, ALERTED = 0, 1, 2
EVENT = np.dtype([("seq", "<i8"), ("response_id", "<i8"), ("kind", "u1")])
END = np.dtype([("block", "<i8"), ("streak", "<i8")])


def streak_ends(events: np.ndarray, carry: int, limit: int) -> tuple[np.ndarray, int]:
    """Which of the ordered ``events`` bring the streak to ``limit``, and the streak after the last one.

    ``carry`` is the streak before the first event.  Streaks count up to ``limit`` only.
    """
    bad = events["kind"] != GOOD
    total = np.cumsum(bad) + carry
    before = np.maximum.accumulate(np.where(bad, 0, total))
    streak = total - before
    return bad & (streak == limit), min(int(streak[-1]), limit)


class SessionStreaks(StatefulProcessor):
    """Emits each response that brings its session's streak to ``limit``, once."""

    def __init__(self, limit: int, block: int = BLOCK):
        self.limit, self.block = limit, block

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getMapState("events", "block long", "events binary")
        self.ends = handle.getValueState("ends", "ends binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(self.ends.get()[0], END) if self.ends.exists() else np.empty(0, END)
        ends = dict(held.tolist())
        waiting = set()
        for part in rows:
            new = np.empty(len(part), EVENT)
            new["seq"], new["response_id"] = part["seq"], part["response_id"]
            new["kind"] = np.where(part["bad"], BAD, GOOD)
            blocks = new["seq"] // self.block
            for b in np.unique(blocks).tolist():
                merged = np.concatenate([self.held(b), new[blocks == b]])
                self.events.updateValue((b,), (np.sort(merged, order=["seq", "response_id"]).tobytes(),))
                waiting.add(b)
        order = sorted(ends.keys() | waiting)
        at = bisect_left(order, min(waiting)) if waiting else len(order)
        while waiting:
            b = order[at]
            if b in waiting:
                waiting.remove(b)
                events = self.held(b).copy()
                reached, end = streak_ends(events, ends[order[at - 1]] if at else 0, self.limit)
                fresh = events[reached & (events["kind"] == BAD)]
                if len(fresh):
                    events["kind"][reached] = ALERTED
                    self.events.updateValue((b,), (events.tobytes(),))
                    yield pd.DataFrame({"response_id": fresh["response_id"], "session": key[0], "seq": fresh["seq"]})
                if ends.get(b) != end and at + 1 < len(order):
                    waiting.add(order[at + 1])
                ends[b] = end
            at += 1
        self.ends.update((np.array(sorted(ends.items()), END).tobytes(),))

    def held(self, block: int) -> np.ndarray:
        if not self.events.containsKey((block,)):
            return np.empty(0, EVENT)
        return np.frombuffer(self.events.getValue((block,))[0], EVENT)

    def close(self) -> None:
        pass


def reached_limits(classes: DataFrame, limit: int, block: int = BLOCK) -> DataFrame:
    """``response_id, session, seq`` of the responses that bring a session's streak to ``limit``, as a stream.

    ``classes`` is a stream of ``response_id, session, seq, class``.  Neutral responses
    change no streak; those without a session or number have no place in one.  An
    alert stays given if a late good response shows that the streak was shorter.
    """
    counted = classes.filter("class in ('good', 'bad') and session is not null and seq is not null "
                             "and response_id is not null").selectExpr("response_id", "session", "seq", "class = 'bad' as bad")
    return counted.groupBy("session").transformWithStateInPandas(
        SessionStreaks(limit, block), "response_id long, session string, seq long", "append", "none")
