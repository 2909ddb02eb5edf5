"""Statistics kept per load, merged, equal those of all rows."""

import random
from datetime import datetime

from dateledger.operators import statistics
from dateledger.streaming.runtime import new_run_dir

from conftest import rows

MONTHS = ["January", "may", " June ", "Smarch", None]
NUMBER = {"January": 1, "may": 5, " June ": 6}


def test_loads_merge(spark):
    r = random.Random(3)
    store, every = new_run_dir(spark, "test-statistics"), []
    for n, size in enumerate([150, 0, 40, 1]):
        load = [(r.choice("abc"), r.choice([1990, 1991, None]), r.choice(MONTHS), r.choice([1, 2, 30, None]),
                 datetime(2024, 1, 1 + n)) for _ in range(size)]
        every += load
        for _ in range(2):                                  # a repeated load is not counted again
            statistics.add_load(spark.createDataFrame(
                load, "path string, year int, month string, day int, loaded_at timestamp"), store, f"load-{n}")
        want = []
        for path, year in {e[:2] for e in every}:
            own = [e for e in every if e[:2] == (path, year)]
            dates = {(NUMBER.get(month, 0), day) for _, _, month, day, _ in own}
            month, day = max(((m, d or -1) for m, d in dates if m), default=(None, -1))
            want.append((path, year, len(own), len(dates), month, None if day == -1 else day, max(e[4] for e in own)))
        assert rows(statistics.file_statistics(spark, store)) == sorted(want, key=lambda t: tuple((x is None, str(x)) for x in t))
