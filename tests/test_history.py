"""Stored tables that take in batches: same table in any order, untouched parts left alone."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from revisio.operators import vintages as vt
from revisio.plans import downloads
from revisio.session import task_count
from revisio.sources import history, parts
from revisio.sources.history import add_fetches, read_history
from revisio.streaming import feeds

from .compare import sf_dir
from .test_plans import physical_plan

COLUMNS = ["series_id", "date", "realtime_start", "realtime_end", "value"]


def _rows(df):
    return sorted(map(str, df.select(*COLUMNS).collect()))


def _files(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def _fetches(spark, seed: int, keys: list[str], days: int = 40):
    """Made-up fetch rows: few values, so that many fetches say nothing new."""
    rng = random.Random(seed)
    rows = [
        (rng.choice(keys), dt.datetime(2024, 1, 1, rng.randint(0, 23)) + dt.timedelta(days=rng.randint(0, days)),
         rng.choice(["2020-01-01", "2020-2-1", "2020-03-01", "01-02-2020"]), rng.choice(["1", "1", "2", ".", "x"]))
        for _ in range(300)
    ]
    return spark.createDataFrame(rows, "request_key string, fetched_at timestamp, date string, value string")


def test_late_batches_in_any_order_give_the_same_history(spark, tmp_path):
    batches = [_fetches(spark, n, keys) for n, keys in enumerate([["a", "b", "C "], ["A", "c"], ["b", "d"]])]
    whole = _rows(vt.build_revision_history(batches[0].union(batches[1]).union(batches[2]))[0])
    for order in ((0, 1, 2), (2, 1, 0)):
        path = f"{tmp_path}/{order[0]}"
        for n in order:
            before = {tuple(r) for r in read_history(spark, path).collect()} if n != order[0] else set()
            found = add_fetches(path, batches[n], str(n)).collect()
            after = {tuple(r) for r in read_history(spark, path).collect()}
            said = {(r.request_key.strip().upper(), r.date) for r in batches[n].collect()}
            assert {r.series_id for r in found} <= {key for key, _ in said}
            gone = {(r.series_id, r.date, r.realtime_start) for r in found if r.change == "delete"}
            new = {(r.series_id, r.date, r.realtime_start, r.realtime_end, r.value) for r in found if r.change != "delete"}
            assert new == after - before
            assert gone == {r[:3] for r in before} - {r[:3] for r in after}
        assert _rows(read_history(spark, path)) == whole
    # The same rows again: under their own name the table stays, under another nothing changes either.
    add_fetches(path, batches[1], "1")
    assert add_fetches(path, batches[1], "again").isEmpty()
    assert _rows(read_history(spark, path)) == whole


def test_a_batch_leaves_other_parts_alone_and_survives_a_stop(spark, tmp_path, monkeypatch):
    everything = _fetches(spark, 7, [f"s{n}" for n in range(30)])
    add_fetches(str(tmp_path), everything, "first")
    before = _files(tmp_path / "intervals")
    late = _fetches(spark, 8, ["s3"], days=20)

    write = parts.PartedTable._write

    def stopped(self, rows, folder, overwrite):
        if folder == "intervals":
            raise KeyboardInterrupt
        write(self, rows, folder, overwrite)

    monkeypatch.setattr(parts.PartedTable, "_write", stopped)
    with pytest.raises(KeyboardInterrupt):
        add_fetches(str(tmp_path), late, "late")
    monkeypatch.undo()
    assert add_fetches(str(tmp_path), late, "late").count() > 0
    after = _files(tmp_path / "intervals")
    changed = {name.split("/")[0] for name in before.keys() | after.keys() if before.get(name) != after.get(name)}
    assert len(changed) == 1 and len({name.split("/")[0] for name in after}) > 10
    assert _rows(read_history(spark, str(tmp_path))) == _rows(vt.build_revision_history(everything.union(late))[0])
    add_fetches(str(tmp_path), everything.limit(0), "none")
    assert _files(tmp_path / "intervals") == after


def _exchanges(monkeypatch) -> dict[str, int]:
    """For each table that is written from now on, how often its plan shuffles."""
    write, seen = parts.PartedTable._write, {}

    def noted(self, rows, folder, overwrite):
        write(self, rows, folder, overwrite)
        seen[folder] = physical_plan(rows).split("\n\n")[0].count("Exchange (")

    monkeypatch.setattr(parts.PartedTable, "_write", noted)
    return seen


def test_a_late_batch_is_compared_in_the_shuffle_that_stores_it(spark, tmp_path, monkeypatch):
    add_fetches(str(tmp_path), _fetches(spark, 1, ["a", "b"]), "first")
    seen = _exchanges(monkeypatch)
    log = history.PartedTable.log
    logs = []
    monkeypatch.setattr(history.PartedTable, "log", lambda *args: logs.append(log(*args)) or logs[-1])
    assert add_fetches(str(tmp_path), _fetches(spark, 2, ["b", "c"]), "late").count() > 0
    assert seen["intervals"] <= 1
    compared = history._before_and_after(logs[0], "late")
    assert physical_plan(history.changes(compared)).split("\n\n")[0].count("Exchange (") == 1


def test_a_longer_history_is_sorted_by_more_tasks(spark, tmp_path, monkeypatch):
    assert task_count(spark, 0) == task_count(spark, 1_000) == spark.sparkContext.defaultParallelism
    assert task_count(spark, 50_000_000) == 10 * task_count(spark, 5_000_000)
    monkeypatch.setattr(history, "task_count", lambda session, rows: task_count(session, rows, rows_a_task=10))
    add = history.PartedTable.log
    logs = []
    monkeypatch.setattr(history.PartedTable, "log", lambda *args: logs.extend([args[1], add(*args)]) or logs[-1])
    fetches = _fetches(spark, 3, ["a", "b"])
    add_fetches(str(tmp_path), fetches, "first")
    assert logs[0].rdd.getNumPartitions() == 30
    assert history._before_and_after(logs[1], "first").rdd.getNumPartitions() == -(-2 * logs[1].count() // 10)
    assert _rows(read_history(spark, str(tmp_path))) == _rows(vt.build_revision_history(fetches)[0])


def test_slices_for_more_tasks_lie_within_those_for_fewer(spark):
    dates = spark.range(5_000).select(F.date_from_unix_date(F.col("id").cast("int")).alias("date"))
    sliced = dates.select(*[history._slice(tasks).alias(f"for_{tasks}") for tasks in (100, 400, 1_400, 2_600)])
    for fewer, more in ((100, 400), (400, 1_400), (1_400, 2_600)):
        within = sliced.groupBy(f"for_{more}").agg(F.count_distinct(f"for_{fewer}").alias("n"))
        assert within.filter("n > 1").isEmpty()
    assert sliced.select("for_2600").distinct().count() > sliced.select("for_100").distinct().count()


def test_no_task_reads_more_fetches_than_a_shuffle_holds_in_memory(spark, tmp_path, monkeypatch):
    # Random text, so that a few rows make a file of more than 16 MB.
    rows = spark.range(300_000).select(
        F.sha2(F.col("id").cast("string"), 512).alias("request_key"), F.lit(dt.datetime(2024, 1, 1)).alias("fetched_at"),
        F.lit("2020-01-01").alias("date"), F.lit("1").alias("value"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/fetches")
    monkeypatch.setattr(history, "_add_fetches", lambda table, fetches, batch: read.append(fetches.rdd.getNumPartitions()))
    read, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(f"{tmp_path}/fetches").rdd.getNumPartitions() == 1
        add_fetches(f"{tmp_path}/history", spark.read.parquet(f"{tmp_path}/fetches"), "first")
        monkeypatch.setattr(feeds, "read_history", lambda *args: None)
        feeds.run_revision_stream(spark, f"{tmp_path}/fetches", f"{tmp_path}/history", f"{tmp_path}/checkpoint")
        assert len(read) == 2 and min(read) > 1
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_any_page_is_that_slice_of_the_whole_order(spark, tmp_path):
    base, path = sf_dir("odd"), f"{tmp_path}/pages"
    pages = downloads.release_download_pages(spark, base, limit=70, out=path).collect()
    rows = downloads.release_positions(spark, base)
    release = max(pages, key=lambda p: p.page).release_id
    whole = [tuple(r) for r in rows.filter(F.col("release_id") == release).orderBy("series_id", "date").collect()]
    assert [r[1] for r in whole] == list(range(1, len(whole) + 1))
    listed = sorted((p for p in pages if p.release_id == release), key=lambda p: p.page)
    assert sum(p.n_rows for p in listed) == len(whole) and [p.has_more for p in listed] == [True] * (len(listed) - 1) + [False]
    for page in (1, len(listed) // 2, len(listed)):
        got = [tuple(r) for r in downloads.read_release_page(spark, path, release, page, limit=70).collect()]
        assert got == whole[(page - 1) * 70 : page * 70]
        assert listed[page - 1].cursor == f"{got[0][2]},{got[0][3]}"
