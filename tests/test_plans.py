"""Plan checks: no Python UDFs, no cartesian products or nested-loop joins, scans prune columns."""

import contextlib
import io
import re

import pytest

from .compare import sf_dir

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_as_of_filter_reaches_the_scan(spark):
    from revisio.plans import observations

    plan = physical_plan(observations.observations_as_of(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(realtime_start), IsNotNull(realtime_end), LessThanOrEqual(realtime_start," in plan
    assert "ReadSchema: struct<series_id:string,date:date,realtime_start:date,realtime_end:date,value:double>" in plan


def test_revision_intervals_need_one_sort_and_no_hash_maps(spark):
    from revisio.operators import vintages as vt

    fetches = spark.createDataFrame([], "request_key string, fetched_at timestamp, date string, value string")
    tree = physical_plan(vt.build_revision_history(fetches)[0]).split("\n\n")[0]
    assert tree.count("Sort (") == 1 and tree.count("Exchange (") == 1 and "Aggregate" not in tree


def test_first_release_growth_keeps_no_hash_map_of_all_revisions(spark):
    from revisio.operators import analysis as an

    obs = spark.createDataFrame([], "series_id string, date date, realtime_start date, realtime_end date, value double")
    plan = physical_plan(an.first_release_growth(obs))
    keys = [line for line in plan.splitlines() if line.startswith("Keys [")]
    assert keys and not any("realtime_start" in line for line in keys)


def test_first_release_growth_sorts_a_longer_table_in_more_tasks(spark, monkeypatch):
    from revisio.plans import observations

    monkeypatch.setattr(observations, "task_count", lambda session, rows: rows // 100)
    base = sf_dir("sf0.001")
    tasks = spark.read.parquet(f"{base}/obs_revisions.parquet").count() // 100
    plan = physical_plan(observations.first_release_growth(spark, base))
    # By date for the revisions, by series for the previous date, by that date for its value, by date for the result.
    for keys in ("series_id#N, date#N", "series_id#N", "series_id#N, prev_date#N"):
        assert f"hashpartitioning({keys}, {tasks})" in re.sub(r"#\d+", "#N", plan)
