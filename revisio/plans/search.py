"""Search queries: ranked full text, id patterns, and tag facets of a search result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import search as se
from ..operators import tags as tg
from ..tables import Tables

OPEN = "DATE '9999-12-31'"


def search_matches(t: Tables, search_text: str) -> DataFrame:
    docs = se.documents(cat.current_series(t.series_catalog), t.series_tags)
    return se.bm25(docs, search_text)


def series_search_ranked(spark: SparkSession, base: str, search_text: str = "consumer prices") -> DataFrame:
    """Series holding every term of ``search_text``, ranked by BM25 (k1 1.2, b 0.75)."""
    t = Tables(spark, base)
    return search_matches(t, search_text).orderBy(F.col("search_rank").desc(), F.col("series_id"))


def _tok(col: str) -> str:
    return f"list_transform(regexp_extract_all(COALESCE({col}, ''), '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x))"


SERIES_SEARCH_RANKED_SQL = f"""
WITH cur AS (SELECT DISTINCT series_id, trim(title) AS title, notes, units, frequency FROM series_catalog WHERE realtime_end = {OPEN}),
tg AS (SELECT series_id, flatten(list({_tok('tag_name')})) AS tt
       FROM (SELECT DISTINCT series_id, tag_name FROM series_tags) WHERE series_id IN (SELECT series_id FROM cur) GROUP BY ALL),
d AS (SELECT cur.series_id, cur.title,
             {_tok('cur.title')} || {_tok('notes')} || {_tok('units')} || {_tok('frequency')} || COALESCE(tg.tt, []) AS tokens
      FROM cur LEFT JOIN tg USING (series_id)),
s AS (SELECT series_id, title, len(tokens) AS dl,
             len(list_filter(tokens, lambda x: x = 'consumer')) AS tf0, len(list_filter(tokens, lambda x: x = 'prices')) AS tf1 FROM d),
st AS (SELECT COUNT(*)::DOUBLE AS n, AVG(dl) AS avgdl, COUNT(*) FILTER (WHERE tf0 > 0)::DOUBLE AS df0,
              COUNT(*) FILTER (WHERE tf1 > 0)::DOUBLE AS df1 FROM s)
SELECT series_id, title,
       ln(1 + (n - df0 + 0.5) / (df0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * dl / avgdl))
     + ln(1 + (n - df1 + 0.5) / (df1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS search_rank
FROM s, st WHERE tf0 > 0 AND tf1 > 0 ORDER BY search_rank DESC, series_id
"""


def series_id_search(spark: SparkSession, base: str, pattern: str = "y*q") -> DataFrame:
    t = Tables(spark, base)
    ids = cat.current_series(t.series_catalog).select("series_id")
    return se.id_pattern_filter(ids, pattern)


SERIES_ID_SEARCH_SQL = f"""
SELECT DISTINCT series_id FROM series_catalog
WHERE realtime_end = {OPEN} AND starts_with(lower(series_id), 'y') AND ends_with(lower(series_id), 'q') AND length(series_id) >= 2
"""


def search_tag_facets(spark: SparkSession, base: str, search_text: str = "consumer prices",
                      chosen: tg.TagChoice = tg.ALL_TAGS) -> DataFrame:
    t = Tables(spark, base)
    scope = search_matches(t, search_text).select("series_id")
    return tg.facets(scope, t.series_tags, chosen.of(t.tag_catalog)).select(F.col("tag_name").alias("name"), "group_id", "series_count")


def search_related_tags(spark: SparkSession, base: str, search_text: str = "consumer prices",
                        tags: tuple[str, ...] = ("monthly",), chosen: tg.TagChoice = tg.ALL_TAGS) -> DataFrame:
    t = Tables(spark, base)
    scope = tg.select_by_tags(search_matches(t, search_text).select("series_id"), t.series_tags, include=tags)
    out = tg.facets(scope, t.series_tags, chosen.of(t.tag_catalog), drop=tags)
    return out.select(F.col("tag_name").alias("name"), "group_id", "series_count")


_MATCH_SQL = SERIES_SEARCH_RANKED_SQL.replace("ORDER BY search_rank DESC, series_id", "")

SEARCH_TAG_FACETS_SQL = f"""
WITH m AS ({_MATCH_SQL}), l AS (SELECT DISTINCT series_id, tag_name FROM series_tags)
SELECT c.name, c.group_id, COUNT(*) AS series_count
FROM l JOIN m USING (series_id) JOIN tag_catalog c ON c.name = l.tag_name GROUP BY ALL
"""

SEARCH_RELATED_TAGS_SQL = f"""
WITH m AS ({_MATCH_SQL}), l AS (SELECT DISTINCT series_id, tag_name FROM series_tags),
sc AS (SELECT series_id FROM m WHERE series_id IN (SELECT series_id FROM l WHERE tag_name = 'monthly'))
SELECT c.name, c.group_id, COUNT(*) AS series_count
FROM l JOIN sc USING (series_id) JOIN tag_catalog c ON c.name = l.tag_name
WHERE l.tag_name <> 'monthly' GROUP BY ALL
"""
