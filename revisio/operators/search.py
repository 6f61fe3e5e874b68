"""Series search: BM25-ranked full text over metadata and tags, and id patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
_PY_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)
K1 = 1.2
B = 0.75


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text column (NULL text gives no tokens)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda x: F.lower(x))


def query_terms(search_text: str) -> list[str]:
    """Distinct lower-cased tokens of a search text, in first-seen order."""
    seen = []
    for tok in _PY_TOKEN.findall(search_text):
        tok = tok.lower()
        if tok not in seen:
            seen.append(tok)
    return seen


def documents(series_current: DataFrame, series_tags: DataFrame) -> DataFrame:
    """One token array per current series: title, notes, units, frequency and its tag names."""
    tag_tokens = (
        series_tags.select("series_id", "tag_name")
        .distinct()
        .join(series_current.select("series_id"), "series_id", "left_semi")
        .groupBy("series_id")
        .agg(F.flatten(F.collect_list(tokens(F.col("tag_name")))).alias("tag_tokens"))
    )
    docs = series_current.select(
        "series_id", "title",
        F.concat(tokens(F.col("title")), tokens(F.col("notes")), tokens(F.col("units")), tokens(F.col("frequency"))).alias("tokens"),
    )
    docs = docs.join(tag_tokens, "series_id", "left")
    return docs.select("series_id", "title", F.concat("tokens", F.coalesce("tag_tokens", F.array().cast("array<string>"))).alias("tokens"))


def _equals(term: str):
    return lambda x: x == F.lit(term)


def bm25(docs: DataFrame, search_text: str, k1: float = K1, b: float = B) -> DataFrame:
    """Documents holding every query term, with their BM25 ``search_rank``.

    Term frequencies come from array expressions per document (no explode), and
    N, the mean length and each term's document frequency from one global
    aggregate used as scalar subqueries.
    """
    terms = query_terms(search_text)
    if not terms:
        raise ValueError("search text has no terms")
    cols = [F.size(F.filter("tokens", _equals(t))).alias(f"tf{i}") for i, t in enumerate(terms)]
    scored = docs.select("series_id", "title", F.size("tokens").alias("dl"), *cols)
    stats = scored.agg(
        F.count("*").cast("double").alias("n"),
        F.avg("dl").alias("avgdl"),
        *[F.count_if(F.col(f"tf{i}") > 0).cast("double").alias(f"df{i}") for i in range(len(terms))],
    )
    n = stats.select("n").scalar()
    avgdl = stats.select("avgdl").scalar()
    rank = F.lit(0.0)
    for i in range(len(terms)):
        df_t = stats.select(f"df{i}").scalar()
        idf = F.ln(F.lit(1.0) + (n - df_t + F.lit(0.5)) / (df_t + F.lit(0.5)))
        tf = F.col(f"tf{i}").cast("double")
        norm = tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / avgdl)
        rank = rank + idf * tf * F.lit(k1 + 1.0) / norm
    matched = scored
    for i in range(len(terms)):
        matched = matched.filter(F.col(f"tf{i}") > 0)
    return matched.select("series_id", "title", rank.alias("search_rank"))


def id_pattern_filter(ids: DataFrame, pattern: str, col: str = "series_id") -> DataFrame:
    """Ids matching a pattern, case-insensitively. ``pre*suf``: starts with ``pre`` and ends
    with ``suf`` without overlap; no star: the pattern occurs anywhere. Every other
    character, ``%`` and ``_`` included, is literal."""
    p = pattern.lower()
    c = F.lower(F.col(col))
    if p.count("*") > 1:
        raise ValueError("a pattern may hold at most one '*'")
    if "*" in p:
        pre, suf = p.split("*")
        cond = c.startswith(pre) & c.endswith(suf) & (F.length(c) >= len(pre) + len(suf))
    else:
        cond = c.contains(p)
    return ids.filter(cond)
