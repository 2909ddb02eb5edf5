"""Jobs that match names in words and compare labels, against plain Python versions."""

import calendar
import datetime
import difflib
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from dateledger.plans import codebook, incremental, labeling, reconcile, validation

from conftest import rows
from test_brute_force import same


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def form(name):
    return re.sub("[^a-z0-9]", "", (name or "").lower())


def ratio(a, b):
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def real_day(iso):
    try:
        return datetime.date.fromisoformat(iso)
    except (ValueError, TypeError):
        return None


def test_states_and_named_facts(spark, folder):
    book = sorted(codebook.codebook_clean(spark, folder).collect(), key=lambda r: r.pos)
    facts = pd.read_parquet(f"{folder}/named_facts.parquet").astype(object)
    facts = facts.where(facts.notna(), None)
    names = {n for t in ("name_lists", "recovered_names", "named_facts")
             for n in pd.read_parquet(f"{folder}/{t}.parquet").state_name if isinstance(n, str)}
    states = {}
    for n in names:
        score, _, r = max((ratio(form(n), form(r.state_name)), -r.pos, r) for r in book if r.state_name is not None)
        states[n] = (r.state_name, r.state_code, score) if form(n) and score > 0 else (None, None, 0.0)
    same(reconcile.state_name_match(spark, folder), [(n, *s) for n, s in states.items()])

    pool, listed, seen, want = defaultdict(dict), defaultdict(set), {}, []
    for r in book:
        first = pool[r.state_code].get(form(r.district_name), (r.pos,))[0]
        pool[r.state_code][form(r.district_name)] = first, r.district_code
    for r in incremental.entity_date_sets(spark, folder).collect():
        listed[r.state_code, r.district_code].add(r.iso_date)
    files = set(pd.read_parquet(f"{folder}/file_inventory.parquet").path)
    for f in facts.itertuples(index=False):
        _, state, score = states.get(f.state_name, (None, None, 0.0))
        state = state if score >= 0.8 else None
        key = state, form(f.district_name)
        if key not in seen:
            best = max(((ratio(key[1], n), -p, c) for n, (p, c) in pool[state].items()), default=(0, 0, None)) \
                if state and key[1] else (0, 0, None)
            seen[key] = best[2] if best[0] >= 0.8 else None
        text = (f.event_date or "").strip()
        iso = text if re.fullmatch(r"\d{4}-\d\d-\d\d", text) and real_day(text) else None
        district = seen[key]
        label = "missing" if district is None or f"muhurat_dates/{state}/{district}.csv" not in files else \
            "1" if iso in listed[state, district] else "0"
        want.append((*f, state, district, iso, label))
    same(reconcile.label_named_facts(spark, folder), want)


def test_lift_and_gain(spark, folder, tmp_path):
    labelled = labeling.label_facts(spark, folder).select("row_id", "state_code", "district_code", "iso_date", "label")
    facts = labelled.collect()
    per_year, sums = Counter(), defaultdict(lambda: [0, 0, 0.0])
    for r in incremental.entity_date_sets(spark, folder).collect():
        if real_day(r.iso_date):
            per_year[r.state_code, r.district_code, r.iso_date[:4]] += 1
    for f in facts:
        if f.label != "missing" and (day := real_day(f.iso_date)):
            s = sums[f.state_code, f.district_code]
            s[0] += 1
            s[1] += f.label == "1"
            s[2] += per_year[f.state_code, f.district_code, f.iso_date[:4]] / (366 if calendar.isleap(day.year) else 365)
    same(labeling.listed_date_lift(spark, folder), [(*k, *s, s[1] / s[2] if s[2] else None) for k, s in sums.items()])

    # labels after the change come from a written store, read by the plain labelling job
    out = str(tmp_path / "rekeyed")
    reconcile.apply_reconciliation(spark, folder, out)
    os.symlink(f"{folder}/fact_rows.parquet", f"{out}/fact_rows.parquet")
    after = {r.row_id: r.label for r in labeling.label_facts(spark, out).select("row_id", "label").collect()}
    pairs = defaultdict(list)
    for f in facts:
        if f.state_code and f.district_code:
            pairs[f.state_code, f.district_code].append((f.label, after[f.row_id]))
    want = [(*k, len(v), *(sum(x[i] == label for x in v) for label in ("missing", "1") for i in (0, 1)))
            for k, v in pairs.items() if any(a != b for a, b in v)]
    same(reconcile.reconcile_gain(spark, folder), want)
    assert want
    report = rows(spark.read.parquet(f"{out}/reconcile_report.parquet"))
    assert len({r[:2] for r in report}) == len(report) > 0


def test_recovery_report(spark, folder):
    lines = []
    report = validation.print_recovery(spark, folder, lines.append)
    exact = ["state_name", "district_name", "matched_district", "geoname_id", "exists_in_dump", "state_match", "was_missing"]
    assert rows(report, *exact) == rows(validation.validate_recovered(spark, folder))
    second = {(r.state_name, r.district_name): r.in_list for r in validation.second_list_match(spark, folder).collect()}
    got = report.collect()
    assert all(r.in_second_list == second[r.state_name, r.district_name] for r in got)
    assert len(lines) == 4 + sum(not r.passed for r in got)
