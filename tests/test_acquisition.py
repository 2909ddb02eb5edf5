"""The acquisition run: its figures, a repeated run, and runs that stop at every step."""

import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from dateledger.plans import acquisition, incremental

from conftest import rows
from test_brute_force import month_num


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def finished(spark, folder, tmp_path_factory):
    """Store folder and result of one undisturbed run."""
    store = str(tmp_path_factory.mktemp("store"))
    return store, rows(acquisition.acquire(spark, folder, store))


def test_figures_match_a_plain_version(spark, folder, finished):
    def table(name):
        return pd.read_parquet(f"{folder}/{name}.parquet")
    stored, found, names = defaultdict(set), defaultdict(set), {}
    for r in table("date_rows").itertuples():
        if m := month_num(r.month):
            stored[r.path].add((r.year, m, r.day))
    for r in incremental.ingest_page_dates(spark, folder).collect():
        if r.month_num:
            found[r.geoname_id].add((r.year, r.month_num, r.day))
    done = {v.strip() for v in table("ledger_lines").value}
    for r in table("worklist").itertuples():
        if (gid := (r.geoname_id or "").strip()) and gid not in done:
            names.setdefault(gid, f"{r.state}/{r.district}/{gid}")
    paths = {t.gid: f"muhurat_dates/{t.state_code}/{t.district_code}.csv" for t in table("fetch_targets").itertuples()}
    listed = set(table("file_inventory").path)
    old = json.loads(table("summary_docs").sort_values("snapshot_id").body.iloc[-1])
    pages = table("page_responses")
    last = set(pages[pages.year == 2025].gid.str.strip())
    after = {p: set(d) for p, d in stored.items()}
    for gid in names.keys() & paths.keys():
        after.setdefault(paths[gid], set()).update(found[gid])
    want = []
    for gid in names.keys() & paths.keys():
        p = paths[gid]
        new = len(found[gid] - stored[p])
        want.append((gid, p, p not in listed, new, len(after[p]), gid in last, new + old.get(names[gid], 0)))
    assert sorted(want) == finished[1]
    assert sum(r[3] for r in want) > 0


def test_a_second_run_appends_nothing(spark, folder, finished):
    store, first = finished
    second = {r[0]: r for r in rows(acquisition.acquire(spark, folder, store))}
    assert second.keys() == {r[0] for r in first if not r[5]}
    for gid, path, _, _, stored, done, count in first:
        if not done:
            assert second[gid] == (gid, path, False, 0, stored, False, count)


def kept(spark, store):
    """What the store holds, without the times of writing."""
    def read(name, *cols):
        return rows(spark.read.parquet(f"{store}/{name}/*").select(*cols))
    return (read("date_rows", "path", "year", "month", "day"), read("file_inventory", "path"),
            read("ledger_lines", "value"), read("summary_docs", "snapshot_id", "body"))


def test_a_stopped_run_goes_on(spark, folder, tmp_path, monkeypatch):
    acquisition.acquire(spark, folder, f"{tmp_path}/whole", "r")
    write, left = acquisition.write_once, [0]

    def stopping(df, path):
        already = acquisition.path_exists(spark, f"{path}/_SUCCESS")
        out = write(df, path)
        if not already:
            left[0] += 1
            raise KeyboardInterrupt
        return out

    monkeypatch.setattr(acquisition, "write_once", stopping)
    while True:
        try:
            acquisition.acquire(spark, folder, f"{tmp_path}/stopped", "r")
            break
        except KeyboardInterrupt:
            pass
    assert left[0] == 7
    assert kept(spark, f"{tmp_path}/stopped") == kept(spark, f"{tmp_path}/whole")


def test_an_empty_worklist_is_an_error(spark, folder, tmp_path):
    for t in ("summary_docs", "ledger_lines"):
        os.symlink(f"{folder}/{t}.parquet", tmp_path / f"{t}.parquet")
    spark.createDataFrame([("S", "D", " ")], "state string, district string, geoname_id string").write.parquet(
        f"{tmp_path}/worklist.parquet")
    with pytest.raises(ValueError, match="worklist"):
        acquisition.acquire(spark, str(tmp_path), f"{tmp_path}/store")
