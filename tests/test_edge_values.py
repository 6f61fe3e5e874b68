"""Cases at the edges of number ranges, depths and document shapes; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from revisio.operators import analysis, catalog, resample
from revisio.plans import ingest
from revisio.session import stable_work_path
from revisio.sources import landed
from revisio.tables import load

from .compare import sf_dir


def test_sums_hold_tiny_and_huge_values(spark):
    day = dt.date(2020, 1, 1)
    rows = [("tiny", day, 4e-11), ("tiny", day, 3e-11), ("huge", day, 9e18), ("huge", day, 1e18), ("none", day, 0.3), ("none", day, -0.1), ("none", day, -0.2)]
    got = resample.resample(spark.createDataFrame(rows, "series_id string, date date, value double"), "m", "sum")
    got = {r.series_id: r.value for r in got.collect()}
    assert abs(got["tiny"] - 7e-11) < 1e-20 and got["huge"] == 1e19 and got["none"] == 0.0


def test_category_chain_deeper_than_sparks_default_limit(spark):
    tree = spark.range(1, 151).select(F.col("id").alias("category_id"), (F.col("id") - 1).alias("parent_id"))
    tree = tree.unionByName(spark.createDataFrame([(0, 0)], "category_id long, parent_id long"))
    assert catalog.category_subtree(tree).agg(F.max("depth"), F.count("*")).first() == (150, 151)


def test_equal_steps_give_no_surprise(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    rows = [("S", d, d, dt.date(9999, 12, 31), 100 + 0.1 * i) for i, d in enumerate(days)]
    obs = spark.createDataFrame(rows, "series_id string, date date, realtime_start date, realtime_end date, value double")
    assert analysis.surprise_index(obs).count() == 0


def test_document_status_of_odd_bodies(spark):
    cases = {
        "[]": "missing_envelope",
        '{"seriess": [{"id": "A"}], "note": 1, "note": 2}': "ok",
        '{"seriess": []}': "empty",
        '{"seriess": [': "malformed",
        '{"error_code": 400}': "missing_envelope",
    }
    rows = [(i, "series", b) for i, b in enumerate(cases)] + [(99, "regional/data", '{"error_code": 400, "error_message": "x"}')]
    got = {r.doc_id: r.status for r in landed.document_status(spark.createDataFrame(rows, "doc_id long, endpoint string, body string")).collect()}
    assert got == {**dict(enumerate(cases.values())), 99: "missing_envelope"}


def test_work_path_does_not_depend_on_the_folder_for_remote_inputs(spark, tmp_path, monkeypatch):
    before = stable_work_path(spark, "job", "s3a://bucket/table")
    monkeypatch.chdir(tmp_path)
    assert stable_work_path(spark, "job", "s3a://bucket/table") == before


def test_a_later_merge_goes_on_from_the_stored_table(spark, tmp_path):
    whole = ingest.merge_series_catalog_updates(spark, sf_dir("sf0.001"), out=f"{tmp_path}/first")
    (tmp_path / "none").mkdir()
    docs = load(spark, sf_dir("sf0.001"), "landed_docs")
    docs.orderBy("fetched_at").limit(20).write.parquet(f"{tmp_path}/none/landed_docs.parquet")
    again = ingest.merge_series_catalog_updates(
        spark, f"{tmp_path}/none", out=f"{tmp_path}/second", earlier=f"{tmp_path}/first/merged"
    )
    assert whole.count() > 0
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))
