"""Reachability and release table sections against a walk in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revisio.operators.graphs import reachable
from revisio.plans import dashboards, ingest

from .compare import sf_dir


def walked(links: list[tuple], starts: list[tuple]) -> set:
    children = defaultdict(set)
    for scope, parent, child in links:
        children[scope, parent].add(child)
    found = set()
    for scope, start in starts:
        level, seen, depth = {start}, {start}, 0
        while level:
            found |= {(scope, start, node, depth) for node in level}
            level = {child for node in level for child in children[scope, node]} - seen
            seen |= level
            depth += 1
    return found


def test_least_depths_with_cycles_and_shortcuts(spark):
    links = [("a", 1, 2), ("a", 2, 3), ("a", 3, 1), ("a", 1, 3), ("a", 4, 4), ("b", 1, 5), ("b", 5, 6), ("b", 5, 6), ("b", None, 1)]
    starts = [("a", 1), ("a", 4), ("b", 1), ("b", 6), ("c", 1)]
    got = reachable(
        spark.createDataFrame(links, "scope string, parent long, child long"), spark.createDataFrame(starts, "scope string, start long"), ("scope",)
    )
    rows = [tuple(r) for r in got.select("scope", "start", "node", "depth").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == walked(links, starts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sections_of_release_tables(spark, folder):
    base = sf_dir(folder)
    els = ingest.ingest_release_table_docs(spark, base).collect()
    got = ingest.release_table_sections(spark, base).collect()
    want = walked([(e.release_id, e.parent_id, e.element_id) for e in els], [(e.release_id, e.element_id) for e in els])
    assert len(got) == len(want) and {(r.release_id, r.start_id, r.element_id, r.depth) for r in got} == want
    values = spark.read.parquet(f"{base}/obs_revisions.parquet").filter("date = '2020-01-01' AND realtime_end = '9999-12-31'")
    known = {r.series_id: r.value for r in values.collect()}
    assert any(r.value is not None for r in got) and all(r.value == known.get(r.series_id) for r in got)
    names = {(e.release_id, e.element_id): (e.name, e.series_id) for e in els}
    assert all((r.name, r.series_id) == names[r.release_id, r.element_id] for r in got)
    one = ingest.release_table_sections(spark, base, start=els[0].element_id).collect()
    assert {r.element_id for r in one} == {node for _, start, node, _ in want if start == els[0].element_id}


def test_categories_have_no_fewer_series_than_those_below(spark):
    base = sf_dir("odd")
    counts = dashboards.category_breadth(spark, base).select("category_id", "period", "n_series")
    tree = spark.read.parquet(f"{base}/category_tree.parquet").select(F.col("category_id").alias("child"), F.col("parent_id").alias("category_id"))
    below = tree.join(counts.withColumnsRenamed({"category_id": "child", "n_series": "fewer"}), "child")
    assert below.join(tree.select(F.col("child").alias("category_id")), "category_id", "left_semi").join(
        counts, ["category_id", "period"], "left"
    ).filter("n_series IS NULL OR n_series < fewer").isEmpty()
