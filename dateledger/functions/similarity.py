"""String similarity scorers.

* :func:`lev_similarity` is native: ``1 - levenshtein / greater length``.
* :func:`sequence_ratio` is the Ratcliff-Obershelp ratio ``2*M/T`` of Python's
  ``difflib.SequenceMatcher`` (no junk heuristics), as an Arrow pandas UDF.
* :func:`weighted_ratio` is a 0-100 "weighted ratio" scorer built from indel
  ratios: plain ratio, token-sort and token-set ratios scaled by 0.95, and
  partial (best window) ratios scaled by 0.9 (0.6 when one string is more than
  eight times longer).  It follows the published definition of the WRatio
  scorer of common fuzzy-matching libraries, without preprocessing.

Both UDF scorers are asymmetric in general; pass (source, candidate).  They are
meant for blocked candidate pairs (names of one state), never for all pairs.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dateledger.functions.codes import _col


def lev_similarity(a: Column | str, b: Column | str) -> Column:
    """``1 - levenshtein(a, b) / greatest(len a, len b)``; 1.0 when both are empty."""
    x, y = _col(a), _col(b)
    longest = F.greatest(F.length(x), F.length(y))
    return F.when(longest == 0, F.lit(1.0)).otherwise(
        1.0 - F.levenshtein(x, y).cast("double") / longest.cast("double")
    )


def numbered_letters(name: Column | str) -> Column:
    """The characters of ``name``, each with its count so far, rare ones first.

    ``anna`` gives ``2n 2a 1n 1a``.  Two names have as many of these in common as
    characters, repeats included.  An empty name gives one entry of its own.
    """
    letters = F.split(_col(name), "")
    numbered = F.transform(letters, lambda c, i: F.struct(
        F.size(F.filter(F.slice(letters, 1, i + 1), lambda x: x == c)).alias("n"), c.alias("c")))
    return F.sort_array(numbered, asc=False)


def letter_bound(a: Column | str, b: Column | str) -> Column:
    """Largest Ratcliff-Obershelp ratio of two names, from their :func:`numbered_letters`.

    Matching blocks cannot hold more characters than the names have in common.
    """
    x, y = _col(a), _col(b)
    return 2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y))


def index_letters(letters: Column | str, threshold: float) -> Column:
    """The first :func:`numbered_letters` of a name; names that can reach ``threshold`` (above 0) share one of them.

    Such names have at least ``length * threshold / (2 - threshold)`` characters in
    common, so they cannot differ in all of the first ones.
    """
    x = _col(letters)
    # the small amount keeps rounding from asking for one character too many
    common = F.ceil(F.size(x) * F.lit(threshold / (2 - threshold)) - 1e-9).cast("int")
    return F.slice(x, 1, F.size(x) - common + 1)


def py_sequence_ratio(a: str, b: str) -> float:
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def _sequence_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(
        [None if x is None or y is None else py_sequence_ratio(x, y) for x, y in zip(a, b)],
        dtype="float64",
    )


def sequence_ratio(a: Column | str, b: Column | str) -> Column:
    """Ratcliff-Obershelp similarity in [0, 1]; null if either side is null."""
    return _sequence_ratio(_col(a), _col(b))


# --- weighted ratio -----------------------------------------------------------

def _lcs_len(s1: str, s2: str) -> int:
    if len(s1) < len(s2):
        s1, s2 = s2, s1
    prev = [0] * (len(s2) + 1)
    for ch in s1:
        cur = [0]
        for j, ch2 in enumerate(s2, start=1):
            cur.append(prev[j - 1] + 1 if ch == ch2 else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def indel_ratio(s1: str, s2: str) -> float:
    """100 * (1 - indel distance / total length); 100 for two empty strings."""
    total = len(s1) + len(s2)
    if total == 0:
        return 100.0
    return 100.0 * 2 * _lcs_len(s1, s2) / total


def _norm_distance(dist: int, lensum: int) -> float:
    return 100.0 if lensum == 0 else 100.0 - 100.0 * dist / lensum


def partial_ratio(s1: str, s2: str) -> float:
    """Best indel ratio of the shorter string against every window of the longer."""
    if not s1 or not s2:
        return 0.0
    if len(s1) > len(s2):
        s1, s2 = s2, s1
    best = _partial_windows(s1, s2)
    if best < 100.0 and len(s1) == len(s2):
        best = max(best, _partial_windows(s2, s1))
    return best


def _partial_windows(needle: str, hay: str) -> float:
    n, m = len(needle), len(hay)
    chars = set(needle)
    best = 0.0
    for i in range(1, n):
        window = hay[:i]
        if window[-1] in chars:
            best = max(best, indel_ratio(needle, window))
    for i in range(m - n + 1):
        window = hay[i:i + n]
        if window[-1] in chars:
            best = max(best, indel_ratio(needle, window))
            if best == 100.0:
                return best
    for i in range(m - n + 1, m):
        window = hay[i:]
        if window[0] in chars:
            best = max(best, indel_ratio(needle, window))
    return best


def token_sort_ratio(s1: str, s2: str) -> float:
    return indel_ratio(" ".join(sorted(s1.split())), " ".join(sorted(s2.split())))


def token_set_ratio(s1: str, s2: str) -> float:
    a, b = set(s1.split()), set(s2.split())
    if not a or not b:
        return 0.0
    inter = a & b
    ab, ba = a - b, b - a
    if inter and (not ab or not ba):
        return 100.0
    ab_j, ba_j = " ".join(sorted(ab)), " ".join(sorted(ba))
    sect_len = len(" ".join(sorted(inter)))
    sep = 1 if sect_len else 0
    sect_ab_len = sect_len + sep + len(ab_j)
    sect_ba_len = sect_len + sep + len(ba_j)
    dist = len(ab_j) + len(ba_j) - 2 * _lcs_len(ab_j, ba_j)
    result = _norm_distance(dist, sect_ab_len + sect_ba_len)
    if not sect_len:
        return result
    sect_ab = _norm_distance(sep + len(ab_j), sect_len + sect_ab_len)
    sect_ba = _norm_distance(sep + len(ba_j), sect_len + sect_ba_len)
    return max(result, sect_ab, sect_ba)


def partial_token_ratio(s1: str, s2: str) -> float:
    t1, t2 = s1.split(), s2.split()
    if not t1 or not t2:
        return 0.0
    a, b = set(t1), set(t2)
    if a & b:
        return 100.0
    result = partial_ratio(" ".join(sorted(t1)), " ".join(sorted(t2)))
    ab, ba = a - b, b - a
    if len(ab) == len(t1) and len(ba) == len(t2):
        return result
    return max(result, partial_ratio(" ".join(sorted(ab)), " ".join(sorted(ba))))


def py_weighted_ratio(s1: str, s2: str) -> float:
    """Weighted ratio 0-100 of two strings (0 when either is empty)."""
    if not s1 or not s2:
        return 0.0
    unbase = 0.95
    l1, l2 = len(s1), len(s2)
    len_ratio = max(l1, l2) / min(l1, l2)
    # the same words in another order count in full, however much blank lies between them
    best = max(indel_ratio(s1, s2), token_sort_ratio(s1, s2) * unbase)
    if len_ratio < 1.5:
        return max(best, token_set_ratio(s1, s2) * unbase)
    partial_scale = 0.9 if len_ratio < 8.0 else 0.6
    best = max(best, partial_ratio(s1, s2) * partial_scale)
    return max(best, partial_token_ratio(s1, s2) * unbase * partial_scale)


@F.pandas_udf(T.DoubleType())
def _weighted_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(
        [None if x is None or y is None else py_weighted_ratio(x, y) for x, y in zip(a, b)],
        dtype="float64",
    )


def weighted_ratio(a: Column | str, b: Column | str) -> Column:
    """Weighted fuzzy ratio in [0, 100]; null if either side is null."""
    return _weighted_ratio(_col(a), _col(b))
