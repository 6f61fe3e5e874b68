"""Hand-built cases for the operators: small tables made by the tests, with odd rows."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from revisio.functions import periods
from revisio.operators import analysis as an
from revisio.operators import catalog as cat
from revisio.operators import transforms as tr
from revisio.operators import vintages as vt
from revisio.sources import landed as ld
from revisio.streaming import feeds

D = dt.date
OPEN = D(9999, 12, 31)
OBS = "series_id string, date date, realtime_start date, realtime_end date, value double"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_week_fortnight_and_half_year_buckets(spark):
    df = spark.createDataFrame([(D(2020, 12, 31),), (D(2021, 1, 3),), (D(2020, 2, 29),), (D(1970, 1, 5),)], "date date")
    out = df.select(
        "date",
        periods.bucket("date", "w").alias("w"), periods.bucket("date", "WEF").alias("wef"),
        periods.bucket("date", "bw").alias("bw"), periods.bucket("date", "sa").alias("sa"),
    )
    got = {r["date"]: r for r in out.collect()}
    assert got[D(2020, 12, 31)]["w"] == D(2021, 1, 3)  # the week across New Year ends on Sunday
    assert got[D(2021, 1, 3)]["w"] == D(2021, 1, 3)
    assert got[D(2020, 12, 31)]["wef"] == D(2021, 1, 1)
    assert got[D(2020, 2, 29)]["sa"] == D(2020, 1, 1)
    assert got[D(1970, 1, 5)]["bw"] == D(1970, 1, 18)


def test_unit_transforms_gaps_zero_and_negative(spark):
    data = [
        ("M", D(2020, 1, 1), 0.0, "m"), ("M", D(2020, 2, 1), 5.0, "m"), ("M", D(2020, 4, 1), -2.0, "m"),
        ("M", D(2020, 5, 1), 4.0, "m"), ("M", D(2021, 2, 1), 10.0, "m"),
    ]
    df = spark.createDataFrame(data, "series_id string, date date, value double, frequency_short string")
    pch = {r["date"]: r["value"] for r in tr.apply_units(df, "pch").collect()}
    assert pch[D(2020, 2, 1)] is None  # zero base
    assert pch[D(2020, 4, 1)] is None  # March is missing: no neighbour is borrowed
    assert pch[D(2020, 5, 1)] == 100.0 * (4.0 / -2.0 - 1)
    pc1 = {r["date"]: r["value"] for r in tr.apply_units(df, "pc1").collect()}
    assert pc1[D(2021, 2, 1)] == 100.0
    pca = {r["date"]: r["value"] for r in tr.apply_units(df, "pca").collect()}
    assert pca[D(2020, 5, 1)] is None  # negative ratio under a power
    log = {r["date"]: r["value"] for r in tr.apply_units(df, "log").collect()}
    assert log[D(2020, 1, 1)] is None and log[D(2020, 4, 1)] is None


def _fetches(spark, data):
    return spark.createDataFrame(data, "request_key string, fetched_at timestamp, date string, value string")


def test_revision_history_drops_unchanged_and_keeps_restored(spark):
    def ts(d, h=12):
        return dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)

    data = [
        ("abc ", ts(1), "2020-1-1", "1.0"), ("ABC", ts(1), "2020-01-01", "1.0"),  # a copy and a padded key
        ("ABC", ts(2), "2020-01-01", "1.0"),  # unchanged: no new interval
        ("ABC", ts(3, 9), "2020-01-01", "2.0"), ("ABC", ts(3, 10), "2020-01-01", "."),  # latest fetch of the day wins
        ("ABC", ts(4), "2020-01-01", "1.0"),  # restored
        ("ABC", ts(4), "01-01-2020", "9.0"),  # day-first date: rejected
    ]
    intervals, rejected = vt.build_revision_history(_fetches(spark, data))
    assert rows(intervals, "realtime_start", "realtime_end", "value") == [
        (D(2024, 1, 1), D(2024, 1, 2), 1.0), (D(2024, 1, 3), D(2024, 1, 3), None), (D(2024, 1, 4), OPEN, 1.0),
    ]
    assert rejected.count() == 1
    for day, want in [(D(2024, 1, 2), 1.0), (D(2024, 1, 3), None), (D(2024, 1, 5), 1.0)]:
        assert [r["value"] for r in vt.as_of(intervals, day).collect()] == [want]


def test_point_in_time_matches_brute_force_with_a_gap(spark):
    obs = spark.createDataFrame([
        ("S", D(2020, 1, 1), D(2020, 2, 1), D(2020, 2, 9), 1.0),
        ("S", D(2020, 1, 1), D(2020, 2, 20), OPEN, 1.5),  # gap from 02-10 to 02-19
        ("S", D(2020, 2, 1), D(2020, 3, 1), D(2020, 3, 4), 2.0),  # withdrawn after 03-04, no row
        ("S", D(2019, 12, 1), D(2020, 1, 5), OPEN, None),
        ("S", D(2019, 12, 1), D(2020, 1, 5), OPEN, None),  # a copy
    ], OBS)
    days = [D(2020, 1, 4), D(2020, 1, 5), D(2020, 2, 5), D(2020, 2, 15), D(2020, 3, 2), D(2020, 3, 10)]
    probes = spark.createDataFrame([("S", d) for d in days], "series_id string, as_of date")
    got = {r["as_of"]: (r["date"], r["value"]) for r in an.point_in_time(obs, probes).collect()}
    data = obs.distinct().collect()
    for d in days:
        known = [r for r in data if r["realtime_start"] <= d <= r["realtime_end"]]
        want = max(known, key=lambda r: r["date"]) if known else None
        assert got[d] == ((want["date"], want["value"]) if want else (None, None))


def test_first_release_growth_uses_base_known_at_first_release(spark):
    obs = spark.createDataFrame([
        ("S", D(2020, 1, 1), D(2020, 2, 1), D(2020, 2, 14), 10.0),
        ("S", D(2020, 1, 1), D(2020, 2, 15), OPEN, 20.0),
        ("S", D(2020, 2, 1), D(2020, 3, 1), OPEN, 22.0),
        ("S", D(2020, 3, 1), D(2020, 3, 5), OPEN, 11.0),
        ("S", D(2020, 2, 15), D(2020, 3, 10), OPEN, 5.0),  # back-filled after March was first published
    ], OBS)
    got = {r["date"]: r["pch"] for r in an.first_release_growth(obs).collect()}
    assert got[D(2020, 1, 1)] is None
    assert abs(got[D(2020, 2, 1)] - 10.0) < 1e-9  # base 20 as known on 2020-03-01
    assert abs(got[D(2020, 3, 1)] - 100.0 * (11.0 / 22.0 - 1)) < 1e-9  # 02-15 was not known yet
    assert abs(got[D(2020, 2, 15)] - 100.0 * (5.0 / 22.0 - 1)) < 1e-9


def test_new_and_revised_compares_with_the_day_before(spark):
    obs = spark.createDataFrame([
        ("S", D(2019, 1, 1), D(2024, 1, 1), D(2024, 1, 9), 1.0),
        ("S", D(2019, 1, 1), D(2024, 1, 10), D(2024, 1, 19), 1.0),  # unchanged value, new interval
        ("S", D(2019, 1, 1), D(2024, 1, 20), OPEN, None),  # withdrawn
        ("S", D(2019, 2, 1), D(2024, 1, 10), OPEN, 3.0),
    ], OBS)
    got = rows(vt.new_and_revised(obs, "2024-01-01", "2024-03-31"), "vintage", "date", "value")
    assert got == [(D(2024, 1, 1), D(2019, 1, 1), 1.0), (D(2024, 1, 10), D(2019, 2, 1), 3.0), (D(2024, 1, 20), D(2019, 1, 1), None)]


def test_category_subtree_skips_cycles_and_bad_parents(spark):
    tree = spark.createDataFrame([
        (0, "root", 0), (1, "a", 0), (2, "b", 1), (3, "c", 2), (10, "x", 11), (11, "y", 10), (12, "self", 12),
        (13, "orphan", 99), (14, "null", None),
    ], "category_id bigint, name string, parent_id bigint")
    got = {r["category_id"]: (r["depth"], list(r["path"])) for r in cat.category_subtree(tree).collect()}
    assert got == {0: (0, [0]), 1: (1, [0, 1]), 2: (2, [0, 1, 2]), 3: (3, [0, 1, 2, 3])}


def _landed(spark, docs):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i + 1, ep, key, base + dt.timedelta(hours=i), body) for i, (ep, key, body) in enumerate(docs)]
    return spark.createDataFrame(data, "doc_id bigint, endpoint string, request_key string, fetched_at timestamp, body string")


def test_document_status_and_parsers(spark):
    # Made-up service responses covering each envelope case.
    child = {"element_id": 3, "release_id": 7, "series_id": "X", "parent_id": 2, "line": "1", "type": "series", "name": "leaf", "level": "2", "children": []}
    mid = {"element_id": 2, "release_id": 7, "series_id": None, "parent_id": 1, "line": "1", "type": "section", "name": "mid", "level": "1", "children": [child]}
    top = {"element_id": 1, "release_id": 7, "series_id": None, "parent_id": None, "line": "1", "type": "section", "name": "top", "level": "0", "children": [mid]}
    docs = [
        ("series", "A", json.dumps({"series": [{"id": None, "series_id": "A", "realtime_start": "2024-01-01", "realtime_end": "9999-12-31",
                                                "title": " T ", "frequency_short": "M", "last_updated": "2024-01-02 08:00:00-05"}]})),
        ("series", "B", '{"seriess": [{"id": "B"'),
        ("series", "C", json.dumps({"error_code": 400})),
        ("series/observations", "a ", json.dumps({"observations": []})),
        ("release/tables", "7", json.dumps({"elements": {"1": top, "3": child}})),
        ("regional/data", "G", json.dumps({"Title": {"2020": [{"region": "R", "code": "01", "value": "1.5", "series_id": "S1"}]}})),
        ("regional/data", "G", json.dumps({"meta": {"data": {"2021-01-01": [{"region": "R", "code": "01", "value": ".", "series_id": "S1"}]}}})),
    ]
    landed = _landed(spark, docs)
    status = {r["doc_id"]: r["status"] for r in ld.document_status(landed).collect()}
    assert status == {1: "ok", 2: "malformed", 3: "missing_envelope", 4: "empty", 5: "ok", 6: "ok", 7: "ok"}
    s = ld.series_rows(landed).collect()
    assert [(r["series_id"], r["frequency_short"], r["last_updated"]) for r in s] == [("A", "m", dt.datetime(2024, 1, 2, 13, 0))]
    els = rows(ld.element_rows(landed), "element_id", "parent_id", "level")
    assert els == [(1, None, 0), (2, 1, 1), (3, 2, 2)]
    reg = rows(ld.regional_value_rows(landed), "date", "code", "value")
    assert reg == [(D(2020, 1, 1), "01", 1.5), (D(2021, 1, 1), "01", None)]


def _move_files(folder, target):
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            os.rename(os.path.join(folder, name), os.path.join(target, name))


def test_revision_stream_in_batches_with_restart_equals_batch(spark, data_dir):
    fetch_log = spark.read.parquet(os.path.join(data_dir, "odd", "fetch_log.parquet"))
    stage = tempfile.mkdtemp(prefix="revisio-stage-")
    parts = fetch_log.withColumn("_p", F.abs(F.hash("request_key", "date")) % 4)
    for p in range(4):
        parts.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{stage}/p{p}")
    src = tempfile.mkdtemp(prefix="revisio-src-")
    work = tempfile.mkdtemp(prefix="revisio-stream-")
    # The first run sees half of the files; the restart picks up the rest from the checkpoint.
    _move_files(f"{stage}/p0", src)
    _move_files(f"{stage}/p1", src)
    feeds.run_revision_stream(spark, src, f"{work}/log", f"{work}/cp", files_per_batch=1)
    _move_files(f"{stage}/p2", src)
    _move_files(f"{stage}/p3", src)
    streamed = feeds.run_revision_stream(spark, src, f"{work}/log", f"{work}/cp", files_per_batch=1)
    replayed = feeds.run_revision_stream(spark, src, f"{work}/log", f"{work}/cp", files_per_batch=1)
    batch, _ = vt.build_revision_history(fetch_log)
    cols = ["series_id", "date", "realtime_start", "realtime_end", "value"]
    assert rows(streamed, *cols) == rows(batch, *cols) == rows(replayed, *cols)


def test_update_feed_drops_only_late_rows(spark):
    def t(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    batches = [[("A", t(20)), ("A", t(20)), ("B", None)], [("B", t(25)), ("C", t(1))], [("A", t(20)), ("D", t(19))]]
    stage = tempfile.mkdtemp(prefix="revisio-feedstage-")
    src = tempfile.mkdtemp(prefix="revisio-feed-")
    for i, b in enumerate(batches):
        spark.createDataFrame(b, "series_id string, last_updated timestamp").coalesce(1).write.parquet(f"{stage}/b{i}")
        _move_files(f"{stage}/b{i}", src)
    work = tempfile.mkdtemp(prefix="revisio-feedwork-")
    out = feeds.run_update_feed(spark, src, f"{work}/sink", f"{work}/cp", files_per_batch=1)
    got = rows(out, "series_id", "last_updated")
    assert len(got) == len(set(got))
    assert ("A", dt.datetime(2024, 1, 20)) in got and ("B", dt.datetime(2024, 1, 25)) in got
    assert ("D", dt.datetime(2024, 1, 19)) in got
    again = feeds.run_update_feed(spark, src, f"{work}/sink", f"{work}/cp", files_per_batch=1)
    assert rows(again, "series_id", "last_updated") == got
