"""Reconciliation of spelled-name district files with the official code book.

Files still named by a spelled district name (``Gan_Tiur.csv``) are matched to
code book districts of the same state (the block key), by exact rule first:
skip rules, then alias rules, then fuzzy similarity.  Matching is an equi-join
on the state code followed by a top-1 window per source; only candidate pairs
inside one state are ever scored, each distinct name pair once.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.similarity import (
    index_letters, letter_bound, lev_similarity, numbered_letters, py_sequence_ratio, sequence_ratio)
from dateledger.functions.text import norm_name, report_name, strip_state_prefix
from dateledger.operators.common import first_per_key, materialize
from dateledger.operators.incremental import path_keys
from dateledger.sources.tables import order_cols

Scorer = Callable[[Column, Column], Column]


def spelled_sources(inventory: DataFrame, pool_states: DataFrame) -> DataFrame:
    """Listed files in a known state folder whose name is not ``NN.csv``.

    Columns: source_path, state_code, folder_path, src_norm.
    """
    keys = path_keys(inventory).filter(~F.col("file_name").rlike(r"^[0-9]{2}\.csv$"))
    states = pool_states.select(F.col("state_code").alias("folder")).distinct()
    src = keys.join(states, "folder", "left_semi")
    return src.select(
        F.col("path").alias("source_path"),
        F.col("folder").alias("state_code"),
        F.regexp_replace("path", "/[^/]*$", "").alias("folder_path"),
        norm_name("stem").alias("src_norm"),
    )


def pool_candidates(forms: DataFrame) -> DataFrame:
    """Distinct matching names per state, with their first place in code book
    order (tie order) and the code of their last row."""
    return forms.groupBy("state_code", "norm_name").agg(
        F.min("pos").alias("first_pos"),
        F.max_by("district_code", "pos").alias("code"),
    )


def similar_names(sources: DataFrame, pool: DataFrame, threshold: float) -> DataFrame:
    """``state_code, src_norm, norm_name`` of all names of a state that can reach ``threshold`` by their characters.

    Names meet on an index of their rarest characters, so a state's names are not all paired.
    """
    def index(names: DataFrame, name: str, letters: str) -> DataFrame:
        lettered = names.select("state_code", name).distinct().withColumn(letters, numbered_letters(name))
        return lettered.withColumn("at", F.explode(index_letters(letters, threshold)))

    met = index(sources, "src_norm", "_x").join(index(pool, "norm_name", "_y"), ["state_code", "at"])
    return met.filter(letter_bound("_x", "_y") >= threshold).select("state_code", "src_norm", "norm_name").distinct()


def best_matches(sources: DataFrame, pool: DataFrame, scorer: Scorer = sequence_ratio,
                 threshold: float | None = None, native: bool = False) -> DataFrame:
    """Top candidate of each source within its state.

    With ``threshold`` (ratio scorer) only pairs with enough characters in common
    to reach it are scored, which cannot change any result at or above the
    threshold.  Python scorers run on distinct (source name, candidate name)
    pairs only.
    """
    if threshold is not None and not native:
        pairs = sources.join(similar_names(sources, pool, threshold), ["state_code", "src_norm"]).join(
            pool, ["state_code", "norm_name"])
    else:
        pairs = sources.join(pool, "state_code")
    if native:
        scored = pairs.withColumn("score", scorer(F.col("src_norm"), F.col("norm_name")))
    else:
        # few bytes but much work: a fixed number of parts keeps all cores busy
        parts = sources.sparkSession.sparkContext.defaultParallelism
        names = pairs.select("src_norm", "norm_name").repartition(parts, "src_norm", "norm_name").distinct()
        names = names.withColumn("score", scorer(F.col("src_norm"), F.col("norm_name")))
        scored = pairs.join(names, ["src_norm", "norm_name"])
    w = Window.partitionBy("source_path").orderBy(F.col("score").desc(), F.col("first_pos"))
    top = scored.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return top.select(
        "source_path", "state_code", "folder_path", "src_norm",
        F.col("norm_name").alias("best_norm"), F.col("code").alias("best_code"),
        F.col("score").cast("double").alias("score"),
    )


MATCH_COLS = ["source_path", "state_code", "src_norm", "best_norm", "best_code", "score"]


def fuzzy_best_match_ratio(sources: DataFrame, pool: DataFrame) -> DataFrame:
    return best_matches(sources, pool, sequence_ratio).select(*MATCH_COLS)


def fuzzy_best_match_lev(sources: DataFrame, pool: DataFrame) -> DataFrame:
    return best_matches(sources, pool, lev_similarity, native=True).select(*MATCH_COLS)


def skip_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("rule") == "skip").select(
        "state_code", F.col("norm_name").alias("src_norm")).distinct()


def alias_rules(rules: DataFrame) -> DataFrame:
    """Last alias rule per (state_code, norm_name) in rule-table order."""
    alias = rules.filter(F.col("rule") == "alias")
    w = Window.partitionBy("state_code", "norm_name").orderBy(*[c.desc() for c in order_cols()])
    last = alias.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return last.select("state_code", F.col("norm_name").alias("src_norm"), F.col("district_code").alias("alias_code"))


def skip_rule_hits(sources: DataFrame, rules: DataFrame) -> DataFrame:
    return sources.join(skip_rules(rules), ["state_code", "src_norm"], "left_semi").select(
        "source_path", "state_code", "src_norm")


def alias_overrides(best: DataFrame, rules: DataFrame) -> DataFrame:
    """Sources forced by an alias rule, beside what fuzzy matching would pick."""
    kept = best.join(skip_rules(rules), ["state_code", "src_norm"], "left_anti")
    j = kept.join(alias_rules(rules), ["state_code", "src_norm"])
    return j.select(
        "source_path", "alias_code",
        F.col("best_code").alias("fuzzy_code"), F.col("score").alias("fuzzy_score"),
        (~F.col("alias_code").eqNullSafe(F.col("best_code"))).alias("differs"),
    )


def reconcile_plan(sources: DataFrame, pool: DataFrame, rules: DataFrame, inventory: DataFrame,
                   threshold: float = config.FUZZY_THRESHOLD) -> DataFrame:
    """One planned action per source: skip -> none; alias -> forced code; else
    the fuzzy best match at or above ``threshold``.  ``op`` is ``merge`` when the
    target exists or receives several sources, else ``rename``."""
    src = sources.join(skip_rules(rules), ["state_code", "src_norm"], "left_anti")
    aliased = src.join(alias_rules(rules), ["state_code", "src_norm"], "left")
    forced = aliased.filter(F.col("alias_code").isNotNull()).select(
        "source_path", "state_code", "folder_path", "src_norm",
        F.col("alias_code").alias("target_code"), F.lit(1.0).alias("score"), F.lit("alias").alias("method"))
    rest = aliased.filter(F.col("alias_code").isNull()).drop("alias_code")
    fuzzy = best_matches(rest, pool, sequence_ratio, threshold=threshold).filter(F.col("score") >= threshold)
    fuzzy = fuzzy.select(
        "source_path", "state_code", "folder_path", "src_norm",
        F.col("best_code").alias("target_code"), "score",
        F.when(F.col("score") == 1.0, "exact").otherwise("fuzzy").alias("method"))
    plan = forced.unionByName(fuzzy).withColumn(
        "target_path", F.concat("folder_path", F.lit("/"), "target_code", F.lit(".csv")))
    listed = (inventory.select(F.col("path").alias("target_path")).distinct()
                               .withColumn("_exists", F.lit(True)))
    plan = plan.join(listed, "target_path", "left")
    many = F.count(F.lit(1)).over(Window.partitionBy("target_path")) > 1
    op = F.when(F.col("_exists").isNotNull() | many, "merge").otherwise("rename")
    return plan.select(
        "source_path", "state_code", "src_norm", "target_code", "target_path",
        F.col("score").cast("double").alias("score"), "method", op.alias("op"),
        F.col("_exists").isNotNull().alias("_target_exists"),
    )


PLAN_COLS = ["source_path", "state_code", "src_norm", "target_code", "target_path", "score", "method", "op"]


def target_collisions(plan: DataFrame) -> DataFrame:
    return plan.filter(F.col("op") == "merge").groupBy("target_path").agg(
        F.count(F.lit(1)).alias("sources"), F.max("_target_exists").alias("exists"))


def plan_op_counts(plan: DataFrame) -> DataFrame:
    return plan.groupBy("op", "method").agg(F.count(F.lit(1)).alias("n"))


def reconcile_report(clean: DataFrame, inventory: DataFrame, store_prefix: str = config.STORE_PREFIX,
                     close: float = config.REPORT_CLOSE) -> DataFrame:
    """Code book districts without a coded file, with the closest spelled-name
    file of their state (score reported even when low).

    One row per state and district name; of repeated code book rows the first
    stays.  Null names count as empty.
    """
    named = clean.fillna("", ["state_name", "district_name"])
    expected = named.withColumns({
        "_path": F.concat(F.lit(store_prefix + "/"), "state_code", F.lit("/"), "district_code", F.lit(".csv")),
        "report_name": report_name("district_name")})
    listed = inventory.select(F.col("path").alias("_path")).distinct()
    expected = expected.join(listed, "_path", "left_anti")
    keys = path_keys(inventory).filter(~F.col("file_name").rlike(r"^[0-9]{2}\.csv$"))
    cands = keys.select(
        F.col("folder").alias("state_code"), F.col("path").alias("_cpath"), "file_name",
        F.lower(F.replace(F.col("stem"), F.lit("_"), F.lit(" "))).alias("cand_name"))
    exact = cands.select("state_code", F.col("cand_name").alias("report_name")).distinct()
    expected = first_per_key(expected.join(exact, ["state_code", "report_name"], "left_anti"),
                             ["state_name", "district_name"], [F.col("pos")])
    pairs = expected.join(cands, "state_code", "left")
    names = pairs.select("report_name", "cand_name").filter(F.col("cand_name").isNotNull()).distinct()
    names = names.withColumn("score", sequence_ratio(F.col("report_name"), F.col("cand_name")))
    scored = pairs.join(names, ["report_name", "cand_name"], "left")
    top = first_per_key(scored, ["pos"], [F.col("score").desc_nulls_last(), F.col("_cpath")])
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return top.select(
        F.col("state_name").alias("state"),
        F.col("district_name").alias("district_expected"),
        F.when(score >= close, "close match").otherwise("missing district").alias("status"),
        F.col("file_name").alias("matched_file"),
        F.bround(score, 2).alias("similarity"),
    )


def mismatch_extract(report: DataFrame) -> DataFrame:
    return report.filter(F.col("status") == "missing district")


def best_states(names: DataFrame, clean: DataFrame) -> DataFrame:
    """``state_name, best_state, state_code, score``: the closest code book state of each distinct name.

    Every name is compared with every state, as nothing narrows the choice.  The
    states of the code book are a closed list, one entry per distinct name, and
    are sent to the tasks.
    """
    pool = first_per_key(
        clean.filter("state_name is not null").withColumn("norm", norm_name("state_name")).filter("norm <> ''"),
        ["norm"], [F.col("pos")])
    states = [(r.norm, r.state_name, r.state_code) for r in pool.orderBy("pos").collect()]

    @F.pandas_udf("best_state string, state_code string, score double")
    def best(norms: pd.Series) -> pd.DataFrame:
        found = []
        for n in norms:
            score, at = max(((py_sequence_ratio(n, s[0]), -i) for i, s in enumerate(states)), default=(0.0, 0))
            found.append((*states[-at][1:], score) if n and score > 0 else (None, None, 0.0))
        return pd.DataFrame(found, columns=["best_state", "state_code", "score"])

    distinct = materialize(names.select("state_name").filter("state_name is not null").distinct())
    forms = distinct.withColumn("norm", norm_name("state_name"))
    matched = forms.select("norm").distinct().withColumn("b", best("norm"))
    return forms.join(matched, "norm").select("state_name", "b.*")


def named_codes(facts: DataFrame, clean: DataFrame, pool: DataFrame,
                threshold: float = config.FUZZY_THRESHOLD) -> DataFrame:
    """``state_name, district_name, state_code, district_code`` of each distinct pair of names in ``facts``.

    The state is matched first, then the district among those of the state; a
    code is null where the best match is below ``threshold``.
    """
    # kept before the scores are filtered: the optimizer would move the filter, and the matcher
    # in it, below the distinct names to the facts themselves
    states = materialize(best_states(facts, clean)).filter(F.col("score") >= threshold).select("state_name", "state_code")
    names = facts.select("state_name", "district_name").distinct().join(states, "state_name")
    names = names.withColumn("src_norm", norm_name("district_name"))
    sources = names.filter("src_norm <> ''").select("state_code", "src_norm").distinct().withColumns({
        "source_path": F.concat_ws("/", "state_code", "src_norm"), "folder_path": F.lit("")})
    best = materialize(best_matches(materialize(sources), pool, threshold=threshold)).filter(F.col("score") >= threshold)
    return names.join(best.select("state_code", "src_norm", F.col("best_code").alias("district_code")),
                      ["state_code", "src_norm"], "left").drop("src_norm")


def recover_missing(name_lists: DataFrame, geo: DataFrame, threshold: float = config.FUZZY_THRESHOLD) -> DataFrame:
    """``state_name, district_name, matched_district, geoname_id, score`` of each district on the missing list.

    A district is looked for among the gazetteer's districts of its state, under all
    the names they have there.  Equal scores go to the least id.  Below ``threshold``
    the match is left out and only its score given, 0 where nothing can be compared.
    """
    form = lambda c: F.regexp_replace(norm_name(c), "district$", "")
    missing = materialize(name_lists.filter("list_name = 'missing'").select("state_name", "district_name").distinct())
    states = (geo.filter("feature_code = 'ADM1'").select(form(strip_state_prefix("name")).alias("state"), "admin1")
              .filter("state <> ''").distinct())
    places = geo.filter("feature_code = 'ADM2'")
    names = F.explode(F.array_union(F.array("name", "asciiname"), F.split("alternatenames", ",")))
    pool = (places.select(F.col("admin1").alias("state_code"), "geonameid", names.alias("one"))
            .select("state_code", "geonameid", form("one").alias("norm_name")).filter("norm_name <> ''")
            .groupBy("state_code", "norm_name").agg(F.min("geonameid").alias("first_pos"))
            .withColumn("code", F.col("first_pos")))
    sources = (missing.withColumns({"state": form("state_name"), "src_norm": form("district_name")}).filter("src_norm <> ''")
               .join(states, "state").select(F.to_json(F.struct("state_name", "district_name")).alias("source_path"),
                                             F.col("admin1").alias("state_code"), F.lit("").alias("folder_path"), "src_norm"))
    best = materialize(best_matches(materialize(sources), pool)).select(
        "source_path", "score", F.when(F.col("score") >= threshold, F.col("best_code")).alias("geoname_id"))
    official = places.select(F.col("geonameid").alias("geoname_id"), F.col("name").alias("matched_district"))
    return (missing.withColumn("source_path", F.to_json(F.struct("state_name", "district_name")))
            .join(best, "source_path", "left").join(official, "geoname_id", "left")
            .select("state_name", "district_name", "matched_district", "geoname_id",
                    F.coalesce("score", F.lit(0.0)).alias("score")))
