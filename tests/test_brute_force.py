"""Jobs without SQL compared with plain Python versions on the sf0.01 tables.

Each plain version follows the job's rule directly (row loops, ``difflib``),
with no Spark and no shared code beyond the page parser, so a planning or
window mistake in the Spark job shows up as a difference.
"""

import difflib
import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from dateledger.plans import codebook, reconcile
from dateledger.plans import incremental

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def month_num(text):
    t = (text or "").strip().lower()
    return MONTHS.index(t) + 1 if t in MONTHS else None


def same(got_df, want_rows):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    got = Counter(tuple(norm(x) for x in r) for r in got_df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in want_rows)
    assert got == want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    """The sf0.01 tables, and their small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def responses(folder):
    return pd.read_parquet(f"{folder}/page_responses.parquet")


def test_best_ratio_match_and_plan(spark, folder):
    forms = codebook.name_normalise(spark, folder).collect()
    pool = defaultdict(list)
    for pos, state, code, norm, _ in sorted(forms):
        pool[state].append((norm, code))
    paths = set(pd.read_parquet(f"{folder}/file_inventory.parquet").path)
    sources = []
    for p in sorted(paths):
        parts = p.split("/")
        if len(parts) < 2 or not parts[-1].endswith(".csv") or re.fullmatch(r"\d{2}\.csv", parts[-1]):
            continue
        if parts[-2] in pool:
            norm = re.sub(r"[^a-z0-9]", "", re.sub(r"_\d+$", "", parts[-1][:-4]).lower())
            sources.append((p, parts[-2], norm, "/".join(parts[:-1])))
    best = {}
    for p, state, norm, _ in sources:
        last_code = dict(pool[state])
        top = (None, None)
        for cand, _ in pool[state]:
            if cand is None:
                # a code book row without a name is never the closest name
                continue
            score = 1.0 if norm == cand == "" else difflib.SequenceMatcher(None, norm, cand, autojunk=False).ratio()
            if top[1] is None or score > top[1]:
                top = (cand, score)
        best[p] = (p, state, norm, top[0], last_code.get(top[0]), top[1])
    same(reconcile.fuzzy_best_match_ratio(spark, folder), best.values())

    rules = pd.read_parquet(f"{folder}/name_rules.parquet")
    skip = {(r.state_code, r.norm_name) for r in rules.itertuples() if r.rule == "skip"}
    alias = {(r.state_code, r.norm_name): r.district_code for r in rules.itertuples() if r.rule == "alias"}
    plan = []
    for p, state, norm, folder_path in sources:
        if (state, norm) in skip:
            continue
        if (state, norm) in alias:
            plan.append((p, state, norm, alias[(state, norm)], 1.0, "alias", folder_path))
        elif best[p][5] is not None and best[p][5] >= 0.80:
            plan.append((p, state, norm, best[p][4], best[p][5], "exact" if best[p][5] == 1.0 else "fuzzy",
                         folder_path))
    targets = Counter(f"{fp}/{code}.csv" for _, _, _, code, _, _, fp in plan)
    want = []
    for p, state, norm, code, score, method, fp in plan:
        target = f"{fp}/{code}.csv"
        op = "merge" if target in paths or targets[target] > 1 else "rename"
        want.append((p, state, norm, code, target, score, method, op))
    same(reconcile.reconcile_districts(spark, folder), want)


def test_approx_distinct_dates_error_bound(spark, folder):
    rows = pd.read_parquet(f"{folder}/date_rows.parquet")
    exact = defaultdict(set)
    for p, y, m, d in zip(rows.path, rows.year, rows.month, rows.day):
        exact[(p, y)].add((month_num(m), d))
    got = {(r[0], r[1]): r[2] for r in incremental.approx_distinct_dates(spark, folder).collect()}
    assert set(got) == set(exact)
    outside = sum(abs(got[k] - len(v)) > max(1, math.ceil(0.05 * len(v))) for k, v in exact.items())
    assert outside <= 0.05 * len(exact)


def test_ledger_store_gaps(spark, folder):
    ledger = pd.read_parquet(f"{folder}/ledger_lines.parquet")
    worklist = pd.read_parquet(f"{folder}/worklist.parquet")
    inventory = pd.read_parquet(f"{folder}/file_inventory.parquet")
    stored_paths = set(pd.read_parquet(f"{folder}/date_rows.parquet", columns=["path"]).path)
    book = codebook.codebook_clean(spark, folder).collect()
    codes = defaultdict(set)
    for _, state_code, state_name, district_code, district_name in book:
        codes[(state_name, district_name)].add((state_code, district_code))
    names = defaultdict(set)
    for state, district, gid in zip(worklist.state, worklist.district, worklist.geoname_id):
        if gid is not None and gid.strip():
            names[gid.strip()].add((state.strip(), district.strip()))
    listed = set(inventory.path)
    spelled_ids = set()
    for p in listed:
        m = re.fullmatch(r".*/([^/]*)/([^/]*?)_([0-9]+)\.csv", p)
        if m and not (re.fullmatch(r"[0-9]{2}", m.group(1)) and re.fullmatch(r"[0-9]{2}", m.group(2))):
            spelled_ids.add(m.group(3))
    want = []
    for gid in {v.strip() for v in ledger.value if v.strip()}:
        if not names[gid]:
            want.append((gid, None, None, None, None, None, "no_worklist_row"))
            continue
        for state, district in names[gid]:
            if not codes[(state, district)]:
                want.append((gid, state, district, None, None, None, "no_code"))
                continue
            for sc, dc in codes[(state, district)]:
                path = f"muhurat_dates/{sc}/{dc}.csv"
                if path in listed:
                    status = None if path in stored_paths else "header_only"
                else:
                    status = "spelled_file_only" if gid in spelled_ids else "no_file"
                if status:
                    want.append((gid, state, district, sc, dc, path, status))
    same(incremental.ledger_store_gaps(spark, folder), want)


def test_summary_store_drift(spark, folder):
    import json

    docs = pd.read_parquet(f"{folder}/summary_docs.parquet")
    latest = json.loads(docs.loc[docs.snapshot_id.idxmax(), "body"])
    rows = pd.read_parquet(f"{folder}/date_rows.parquet")
    stored = Counter(rows.path)
    distinct = defaultdict(set)
    for p, y, m, d in zip(rows.path, rows.year, rows.month, rows.day):
        distinct[p].add((y, month_num(m), d))
    codes = defaultdict(set)
    for _, sc, sn, dc, dn in codebook.codebook_clean(spark, folder).collect():
        codes[(sn, dn)].add((sc, dc))
    want = []
    for key, count in latest.items():
        parts = key.split("/")
        state = parts[0].strip()
        district = parts[1].strip() if len(parts) > 1 else None
        pairs = codes[(state, district)]
        if not pairs:
            want.append((key, count, None, None, None, 0, 0, None, "no_code"))
        for sc, dc in pairs:
            path = f"muhurat_dates/{sc}/{dc}.csv"
            drift = count - stored[path]
            status = "matches" if drift == 0 else "more_in_summary" if drift > 0 else "more_stored"
            want.append((key, count, sc, dc, path, stored[path], len(distinct[path]), drift, status))
    same(incremental.summary_store_drift(spark, folder), want)
