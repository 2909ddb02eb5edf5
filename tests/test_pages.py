"""Page parsing, outcomes and streaks on made-up pages."""

import pytest

from dateledger.operators import pages as P
from dateledger.sources.pages import parse_page

from conftest import rows


def card(title, status=None, extra=""):
    t = f'<a class="dpMuhurtaTitleLink" href="/d">{title}</a>' if title is not None else ""
    s = f'<div class="dpMuhurtaMessage">{status}</div>' if status is not None else ""
    return f'<div class="dpSingleBlock">{t}{s}{extra}</div>'


FILL = "<p>" + "filler text " * 100 + "</p>"
CARDS = "".join([
    card("May 5, 1990 Saturday", "Auspicious marriage muhurat"),            # A and B
    card("June 6, 1990 Wednesday", "Marriage muhurat (partial)"),           # B only
    card(None, "Auspicious marriage muhurat"),                              # no title link
    card("Saturday, May 5, 1990", "Auspicious marriage muhurat"),           # not anchored
    card("July 7, 1990", None, '<div class="dpCardText">shubh vivah muhurta</div>'),  # A only
    card("MAY 9, 1990", "Shubh vivah\tmuhurta"),                       # NBSP and tab
    '<div class="dpWrap">' + card("May 10, 1990", "Auspicious marriage muhurat") + "</div>",  # too deep
])
PAGE = f"<html><head><title>Cal 1990</title></head><body>{FILL}<div class=\"dpMuhurtaBlock\">{CARDS}</div></body></html>"


def test_parser_cards():
    p = parse_page(PAGE)
    assert p["has_container"] is True
    assert [c["card_pos"] for c in p["cards"]] == [1, 2, 3, 4, 5, 6]
    assert p["cards"][2]["title"] is None
    assert p["cards"][4]["status"] is None and "shubh vivah" in p["cards"][4]["card_text"]
    assert p["cards"][5]["status"] == "Shubh vivah muhurta"
    assert p["cards"][5]["card_text"] is None


def test_pages_without_container_skip_the_parser(spark):
    from dateledger.sources.pages import parse_pages

    # made-up pages: no container, an entity-spelled container class, none
    df = spark.createDataFrame(
        [(1, "<html><body><p>Access Denied</p></body></html>"),
         (2, '<div class="dp&#77;uhurtaBlock"><div class="dpSingleBlock">x</div></div>'),
         (3, None)],
        "id int, html string")
    got = {r.id: r.p for r in df.select("id", parse_pages("html").alias("p")).collect()}
    assert got[1].has_container is False and got[1].cards == []
    assert got[2].has_container is True and len(got[2].cards) == 1
    assert got[3] is None


def test_card_records_variants(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None)], "response_id long, html string")
    a = rows(P.card_records(pages, "a"))
    b = rows(P.card_records(pages, "b"))
    assert a == [(1, 1, 1990, "May", 5), (1, 5, 1990, "July", 7), (1, 6, 1990, "MAY", 9)]
    assert b == [(1, 1, 1990, "May", 5), (1, 2, 1990, "June", 6), (1, 6, 1990, "May", 9)]


def test_outcomes(spark):
    big = FILL * 2
    pages = [
        (1, "<html>" + "x" * 400 + "</html>", None),
        (2, "<html>Access Denied" + big[:2900] + "</html>", None),
        (3, "<html>Cloudflare check" + big + "</html>", None),
        (4, "<html>please verify" + big + "</html>", None),
        (5, f'<html>{big}<div class="dpMuhurtaBlock"></div></html>', None),
        (6, PAGE, None),
        (7, None, "429 Too Many Requests"),
        (8, None, "list index out of range"),
        (9, "<p>" + "क" * 900 + "</p>", None),
    ]
    df = spark.createDataFrame(pages, "response_id long, html string, error string")
    got = {r[0]: tuple(r[1:]) for r in P.page_outcomes(df).collect()}
    assert got[1][:2] == ("small", "bad")
    assert got[2][:2] == ("no_container", "bad") and got[2][3] is True
    assert got[3][:2] == ("challenge", "bad")
    assert got[4][:2] == ("verification", "bad")
    assert got[5][:2] == ("no_cards", "neutral")
    assert got[6][:2] == ("cards", "good")
    assert got[7][:2] == ("network_error", "bad") and got[7][2] is None
    assert got[8][:2] == ("unexpected_error", "neutral")
    assert got[9][0] == "no_container" and got[9][2] == 2707   # 900 characters, 2707 bytes


def test_titles_links_text(spark):
    html = '<HTML><TITLE lang="x">A\n B </title><a class="c" href="/1">x</a><a href="/2?a=1&amp;b">y</a><a name="n">z</a></HTML>'
    df = spark.createDataFrame([(1, html), (2, "<p>no title</p>"), (3, None)], "response_id long, html string")
    assert rows(P.page_titles(df)) == [(1, "A\n B "), (2, None)]
    assert rows(P.page_links(df)) == [(1, 1, "/1"), (1, 2, "/2?a=1&amp;b")]
    clean = rows(P.page_text_clean(spark.createDataFrame([(1, " a  b\t\nc ")], "response_id long, html string")))
    assert clean == [(1, 9, 11, 5)]


def test_response_streak_chunks(spark):
    # bad, bad, neutral, bad, good, bad -> 1, 2, 2, 3, 0, 1, in several chunk sizes
    bad = "<html>" + "x" * 10 + "</html>"
    neutral = None
    good = PAGE
    seq = [bad, bad, neutral, bad, good, bad, bad, bad]
    data = [(i + 1, "s1", i + 1, h, None if h is not None else "list index out of range") for i, h in enumerate(seq)]
    data += [(100 + i, "s2", i + 1, bad, None) for i in range(12)]
    df = spark.createDataFrame(data, "response_id long, session string, seq long, html string, error string")
    for chunk in (1, 2, 3, 100000):
        got = {r["response_id"]: (r["streak"], r["alert"]) for r in P.response_streaks(df, 10, chunk).collect()}
        assert [got[i][0] for i in range(1, 9)] == [1, 2, 2, 3, 0, 1, 2, 3]
        assert [got[100 + i][0] for i in range(12)] == list(range(1, 13))
        assert got[109][1] is True and got[108][1] is False
    alerts = rows(P.streak_alerts(P.response_streaks(df, 10)))
    assert alerts == [("s2", 10, 12, 3)]
