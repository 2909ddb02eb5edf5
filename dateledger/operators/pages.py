"""Jobs over fetched pages: outcomes, titles, links, text, card records, streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.codes import strip_blanks
from dateledger.functions.dates import MONTH_NAMES, month_name_number
from dateledger.functions.paths import coded_path
from dateledger.functions.text import collapse_ws, keyword_cnf
from dateledger.operators.common import materialize
from dateledger.operators.streaks import streak_scan
from dateledger.sources.pages import parse_pages

# Card title: a word, blanks, one or two digits, a comma, optional blanks, four digits.
TITLE_PATTERN = r"(?U)^(\w+)\s+([0-9]{1,2}),\s*([0-9]{4})"
# Status keywords: every group must contain a match (plain lower-case substrings).
KEYWORDS_A = [["auspicious", "shubh"], ["marriage", "wedding", "vivah"], ["muhurat", "muhurta"]]
KEYWORDS_B = [["marriage", "vivah", "wedding"], ["muhurat", "muhurta"]]
# Error texts that mean the fetch was refused or cut (a blocking sign).
NETWORK_ERROR_WORDS = [
    "timeout", "connection", "access denied", "forbidden", "403", "429",
    "too many requests", "blocked", "reset",
]
SMALL_PAGE_BYTES = 1000
DEBUG_PAGE_BYTES = 5000

TITLE_RE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title>"
# An attribute value in double quotes, single quotes or none.
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]+)"""
# The href value of an a element, quotes included; other attributes before it are passed over whole.
LINK_RE = rf"(?is)<a(?:\s+(?!href\s*=)[^\s=>\"']+(?:\s*=\s*{_VALUE})?)*\s+href\s*=\s*({_VALUE})"


def _status(card: Column, variant: str) -> Column:
    if variant == "a":
        return F.coalesce(card["status"], card["card_text"])
    return F.coalesce(card["status"], F.lit(""))


def is_record(card: Column, variant: str = "a") -> Column:
    """A card gives a record: dated title and the variant's keyword rule."""
    groups = KEYWORDS_A if variant == "a" else KEYWORDS_B
    dated = F.coalesce(card["title"].rlike(TITLE_PATTERN), F.lit(False))
    return dated & keyword_cnf(_status(card, variant), groups)


def parsed_pages(pages: DataFrame, *cols: str) -> DataFrame:
    """Pages with non-null html and their parse ``p`` (container flag, cards)."""
    return pages.filter(F.col("html").isNotNull()).select(*cols, parse_pages("html").alias("p"))


def card_records(pages: DataFrame, variant: str = "a", extra: tuple[str, ...] = ()) -> DataFrame:
    """Dated marriage records of every card: response_id, card_pos, year, month, day."""
    # explode_outer: a plain explode makes the optimizer add a "has cards" filter
    # below the parse, which would run the parser a second time; pages without
    # cards give one null card here, which is not a record
    cards = parsed_pages(pages, "response_id", *extra).select(
        "response_id", *extra, F.explode_outer("p.cards").alias("c"))
    rec = cards.filter(F.col("c").isNotNull() & is_record(F.col("c"), variant))
    title = F.col("c.title")
    word = F.regexp_extract(title, TITLE_PATTERN, 1)
    month = word if variant == "a" else F.initcap(word)
    return rec.select(
        "response_id", *extra,
        F.col("c.card_pos").alias("card_pos"),
        F.regexp_extract(title, TITLE_PATTERN, 3).cast("int").alias("year"),
        month.alias("month"),
        F.regexp_extract(title, TITLE_PATTERN, 2).cast("int").alias("day"),
    )


def with_outcomes(pages: DataFrame) -> DataFrame:
    """Add ``outcome`` (first rule that applies), ``class`` (good/neutral/bad),
    ``n_bytes`` and ``debug_flag`` to page rows; other columns are kept."""
    low_err = F.lower("error")
    net = F.lit(False)
    for w in NETWORK_ERROR_WORDS:
        net = net | low_err.contains(w)
    low = F.lower("html")
    n_bytes = F.octet_length("html").cast("long")
    parsed = pages.withColumns({
        "_p": F.when(F.col("html").isNotNull(), parse_pages("html")),
        "n_bytes": n_bytes,
    })
    outcome = (
        F.when(F.col("error").isNotNull(), F.when(net, "network_error").otherwise("unexpected_error"))
        .when(F.col("n_bytes") < SMALL_PAGE_BYTES, "small")
        .when(F.size("_p.cards") > 0, "cards")
        .when(low.contains("cloudflare"), "challenge")
        .when(low.contains("please verify"), "verification")
        .when(~F.coalesce("_p.has_container", F.lit(False)), "no_container")
        .otherwise("no_cards")
    )
    debug = F.coalesce(
        (F.col("n_bytes") < DEBUG_PAGE_BYTES)
        & (F.col("html").contains("Access Denied") | F.col("html").contains("Rate Limit")),
        F.lit(False),
    )
    with_outcome = parsed.withColumns({"outcome": outcome, "debug_flag": debug}).drop("_p")
    klass = (
        F.when(F.col("outcome") == "cards", "good")
        .when(F.col("outcome").isin("unexpected_error", "no_cards"), "neutral")
        .otherwise("bad")
    )
    return with_outcome.withColumn("class", klass)


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Outcome, class, size and debug flag of every response."""
    return with_outcomes(pages).select("response_id", "outcome", "class", "n_bytes", "debug_flag")


OUTCOMES = ["cards", "no_cards", "no_container", "small", "challenge", "verification",
            "network_error", "unexpected_error"]


def outcome_rates(pages: DataFrame) -> DataFrame:
    """Responses per outcome and the share of bad ones, per fetch session and
    per district (trimmed gid).

    Columns: scope ('session' or 'district'), key, responses, good, neutral,
    bad, bad_share, then one count per outcome.  Each response is classified
    once and turned into one row per scope, so a single aggregation (partial
    counts before the shuffle) serves both scopes.
    """
    d = with_outcomes(pages.select("response_id", "session", "gid", "html", "error"))
    scopes = F.array(
        F.struct(F.lit("session").alias("scope"), F.col("session").alias("key")),
        F.struct(F.lit("district").alias("scope"), strip_blanks("gid").alias("key")),
    )
    rows = d.select(F.explode_outer(scopes).alias("s"), "outcome", "class").select(
        "s.scope", "s.key", "outcome", "class")
    klass, outcome = F.col("class"), F.col("outcome")
    out = rows.groupBy("scope", "key").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(klass == "good").alias("good"),
        F.count_if(klass == "neutral").alias("neutral"),
        F.count_if(klass == "bad").alias("bad"),
        *[F.count_if(outcome == o).alias(o) for o in OUTCOMES],
    )
    share = F.col("bad").cast("double") / F.col("responses").cast("double")
    return out.select("scope", "key", "responses", "good", "neutral", "bad", share.alias("bad_share"), *OUTCOMES)


def page_titles(pages: DataFrame) -> DataFrame:
    has = F.col("html").rlike(TITLE_RE)
    return pages.filter(F.col("html").isNotNull()).select(
        "response_id", F.when(has, F.regexp_extract("html", TITLE_RE, 1)).alias("title"))


def page_links(pages: DataFrame) -> DataFrame:
    quoted = F.regexp_extract_all("html", F.lit(LINK_RE), 1)
    links = F.transform(quoted, lambda v: F.regexp_replace(v, r"""(?s)^(["'])(.*)\1$""", "$2"))
    return pages.filter(F.col("html").isNotNull()).select(
        "response_id", F.posexplode(links).alias("pos", "href")
    ).select("response_id", (F.col("pos") + 1).cast("int").alias("pos"), "href")


def keyword_filter(pages: DataFrame, groups=KEYWORDS_A) -> DataFrame:
    return pages.filter(keyword_cnf("html", groups)).select("response_id")


def page_text_clean(pages: DataFrame) -> DataFrame:
    clean = collapse_ws("html")
    return pages.filter(F.col("html").isNotNull()).select(
        "response_id",
        F.length("html").alias("n_chars"),
        F.octet_length("html").alias("n_bytes"),
        F.length(clean).alias("clean_chars"),
    )


def response_streaks(pages: DataFrame, limit: int = config.STREAK_LIMIT,
                     chunk_rows: int = 100_000) -> DataFrame:
    """Bad responses since the last good one, per session in seq order."""
    d = with_outcomes(pages.select("response_id", "session", "seq", "html", "error"))
    # the scan reads its input twice (rows and per-chunk summaries): keep the
    # parsed classes, a few bytes per response, instead of parsing twice
    return class_streaks(materialize(d.select("response_id", "session", "seq", "class")), limit, chunk_rows)


def class_streaks(classes: DataFrame, limit: int = config.STREAK_LIMIT, chunk_rows: int = 100_000) -> DataFrame:
    """Streaks from the classes of responses (``response_id, session, seq, class``)."""
    s = streak_scan(
        classes, ["session"], F.floor(F.col("seq") / chunk_rows), [F.col("seq"), F.col("response_id")],
        add=F.col("class") == "bad", reset=F.col("class") == "good",
    )
    return s.select("response_id", "session", "seq", "streak", (F.col("streak") >= limit).alias("alert"))


def streak_alerts(streaks: DataFrame) -> DataFrame:
    return (
        streaks.groupBy("session")
        .agg(F.min(F.when(F.col("alert"), F.col("seq"))).alias("first_alert_seq"),
             F.max("streak").alias("max_streak"),
             F.count_if("alert").alias("alerts"))
        .filter(F.col("alerts") > 0)
    )


def entity_empty_streak(pages: DataFrame, limit: int = config.EMPTY_RUN_LIMIT) -> DataFrame:
    """Runs of consecutive fetched years without records, per trimmed gid."""
    n_rec = F.when(
        F.col("html").isNotNull(),
        F.size(F.filter(parse_pages("html")["cards"], lambda c: is_record(c, "a"))),
    ).otherwise(F.lit(0))
    d = materialize(pages.select("response_id", strip_blanks("gid").alias("gid"), "year", "seq", n_rec.alias("_n")))
    s = streak_scan(
        d, ["gid"], F.col("year"), [F.col("year"), F.col("seq"), F.col("response_id")],
        add=F.col("_n") == 0, reset=F.col("_n") > 0,
    )
    return s.select("response_id", "gid", "year", "streak", (F.col("streak") > limit).alias("flagged"))


def title_month(month_num: Column) -> Column:
    names = F.array(*[F.lit(m.capitalize()) for m in MONTH_NAMES])
    return F.try_element_at(names, month_num)


def ingest_page_dates(pages: DataFrame, active_names: DataFrame) -> DataFrame:
    """Distinct dates found on pages of active districts, with worklist names.

    ``active_names`` holds one row per active id (geoname_id, state, district).
    """
    p = pages.withColumn("geoname_id", strip_blanks("gid")).join(
        active_names.select("geoname_id"), "geoname_id", "left_semi")
    rec = card_records(p, "a", extra=("geoname_id",))
    m = month_name_number("month")
    dates = rec.select("geoname_id", "year", m.alias("month_num"), "day").distinct()
    return dates.join(active_names, "geoname_id").select(
        "geoname_id", "state", "district", "year", "month_num", title_month(F.col("month_num")).alias("month"), "day")


def stream_card_keys(pages: DataFrame) -> DataFrame:
    """Per response, its distinct record dates (trimmed gid, year, month_num, day).

    De-duplicated inside the response's own row, so no state is needed to
    count each response once per date.
    """
    parsed = pages.filter(F.col("html").isNotNull()).select(
        strip_blanks("gid").alias("gid"), parse_pages("html").alias("p"))
    recs = F.filter("p.cards", lambda c: is_record(c, "a"))
    keys = F.transform(recs, lambda c: F.struct(
        F.regexp_extract(c["title"], TITLE_PATTERN, 3).cast("int").alias("year"),
        month_name_number(F.regexp_extract(c["title"], TITLE_PATTERN, 1)).alias("month_num"),
        F.regexp_extract(c["title"], TITLE_PATTERN, 2).cast("int").alias("day"),
    ))
    # explode_outer for the same reason as in card_records
    return parsed.select("gid", F.explode_outer(F.array_distinct(keys)).alias("k")).filter(
        F.col("k").isNotNull()).select("gid", "k.year", "k.month_num", "k.day")


def page_store_check(pages: DataFrame, targets: DataFrame, date_rows: DataFrame,
                     store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Per date file and year asked for: dates that its pages show against those the store holds.

    Only pages that came as asked count (outcome ``cards`` or ``no_cards``).  Districts
    that share a file are checked together.
    """
    key = ["path", "year", "month_num", "day"]
    pages = pages.withColumnRenamed("year", "asked")
    paths = targets.select("gid", coded_path(store_prefix, "state_code", "district_code").alias("path"))
    good = materialize(
        with_outcomes(pages.select("response_id", "gid", "asked", "html", "error"))
        .filter(F.col("outcome").isin("cards", "no_cards")).select("response_id", "asked", strip_blanks("gid").alias("gid"))
        .join(paths, "gid").select("response_id", "path", "asked"))
    dates = lambda rows, name: (rows.withColumn("month_num", month_name_number("month")).filter("month_num is not null")
                                .select(*key).distinct().withColumn("side", F.lit(name)))
    shown = dates(card_records(pages, "a").join(good, "response_id").filter("year = asked"), "page")
    sides = shown.union(dates(date_rows, "store")).groupBy(*key).agg(
        F.max(F.col("side") == "page").alias("is_shown"), F.max(F.col("side") == "store").alias("is_stored"))
    counts = sides.groupBy("path", "year").agg(
        F.count_if("is_shown").alias("shown"), F.count_if("is_stored").alias("stored"),
        F.count_if(F.col("is_shown") & ~F.col("is_stored")).alias("not_stored"),
        F.count_if(F.col("is_stored") & ~F.col("is_shown")).alias("not_shown"))
    return (good.groupBy("path", F.col("asked").alias("year")).agg(F.count(F.lit(1)).alias("pages"))
            .join(counts, ["path", "year"], "left").fillna(0, ["shown", "stored", "not_stored", "not_shown"]))
