"""Choices and pages of listings. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from revisio.operators import analysis as an
from revisio.operators import catalog as cat
from revisio.plans import regional
from revisio.sources.listings import read_page, store_listing

from .compare import assert_same, duck, sf_dir


@pytest.mark.parametrize(("offset", "size"), [(0, 7), (1995, 10), (990, 1010), (3000, 5), (5, 0)])
def test_any_page_is_that_slice_of_the_whole_order(spark, tmp_path, offset, size):
    rows = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("n"), (F.col("id") % 3).alias("other"))
    store_listing(rows, str(tmp_path), F.col("n").desc(), files=4)
    page = read_page(spark, str(tmp_path), offset, size)
    got = [(r.position, r.n) for r in page.collect()]
    assert got == [(i + 1, 1999 - i) for i in range(2000)][offset : offset + size]


def test_a_page_reads_only_its_own_file(spark, tmp_path):
    store_listing(spark.range(80_000), str(tmp_path), "id", files=8)
    last = max(tmp_path.glob("rows/part-*"))
    last.write_bytes(b"broken")
    assert [r.id for r in read_page(spark, str(tmp_path), 40_000, 3).collect()] == [40_000, 40_001, 40_002]
    with pytest.raises(Exception, match=last.name):
        read_page(spark, str(tmp_path), 79_990, 3).collect()


def test_empty_listings_have_empty_pages(spark, tmp_path):
    store_listing(spark.range(0), str(tmp_path), "id")
    assert read_page(spark, str(tmp_path), 0, 10).collect() == []


def test_series_are_chosen_by_full_or_short_attributes(spark):
    names = ["frequency", "frequency_short", "units", "units_short", "seasonal_adjustment", "seasonal_adjustment_short"]
    series = spark.createDataFrame([("A", "Monthly", "m", "Percent", "%", "None", "nsa"), ("B", "Annual", "a", "Percent", "%", "None", "nsa")], ["series_id", *names])

    def ids(**wanted):
        return sorted(r.series_id for r in cat.with_attributes(series, **wanted).collect())

    assert ids() == ids(units="Percent") == ids(seasonal_adjustment="NSA") == ["A", "B"]
    assert ids(frequency="M") == ids(frequency="Monthly", units="%") == ["A"]
    assert ids(units="Index") == []


def test_spreads_of_named_pairs(spark):
    days = [("A", "2020-01-01", 3.0), ("B", "2020-01-01", 1.0), ("C", "2020-01-01", 9.0), ("A", "2020-01-02", 5.0), ("B", "2020-01-02", None)]
    values = spark.createDataFrame(days, "series_id string, date string, value double")
    pairs = spark.createDataFrame([("B", "A"), ("B", "A"), ("A", "none"), ("A", "A")], "series_a string, series_b string")
    got = sorted((r.series_a, r.series_b, r.date, r.spread) for r in an.named_spreads(values, pairs).collect())
    assert got == [("A", "A", "2020-01-01", 0.0), ("A", "A", "2020-01-02", 0.0), ("B", "A", "2020-01-01", -2.0)]


def test_surprises_against_a_supplied_expectation(spark):
    obs = spark.sql(
        "SELECT 'A' AS series_id, date(make_date(2020, m, 1)) AS date, make_date(2020, m, 15) AS realtime_start, "
        "DATE '9999-12-31' AS realtime_end, v AS value FROM VALUES (1, 1.0D), (2, 4.0D), (3, 5.0D), (4, 9.0D) AS x(m, v)"
    )
    expected = obs.filter("month(date) <> 4").select("series_id", "date", F.lit(2.0).alias("expected"))
    # Surprises are -1, 2 and 3; only the third has two before it, and nothing was expected of April.
    got = an.surprise_index(obs, expected).collect()
    assert [(r.release_day.month, r.n_series) for r in got] == [(3, 1)]
    assert got[0].surprise_index == pytest.approx(3 / 4.5**0.5)


@pytest.mark.parametrize("units", ["lin", "chg"])
def test_regional_values_on_a_coarser_grid(spark, units):
    base = sf_dir("odd")
    month = regional.regional_values(spark, base, "state", "Monthly", units, target="q", method="avg", start="2019-01-01")
    sql = f"""
    WITH m AS (SELECT DISTINCT series_id, series_group, region_name FROM series_catalog WHERE realtime_end = DATE '9999-12-31'
               AND series_group IS NOT NULL AND region_type = 'state' AND frequency = 'Monthly'),
    q AS (SELECT series_id, CAST(date_trunc('quarter', date) AS DATE) AS date, AVG(value) AS level
          FROM (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = DATE '9999-12-31') JOIN m USING (series_id) GROUP BY ALL),
    v AS (SELECT a.*, {"a.level" if units == "lin" else "a.level - b.level"} AS value
          FROM q a LEFT JOIN q b ON a.series_id = b.series_id AND b.date = CAST(a.date - INTERVAL 3 MONTH AS DATE)),
    d AS (SELECT DISTINCT series_group, date FROM v JOIN m USING (series_id) WHERE level IS NOT NULL AND date >= DATE '2019-01-01'),
    n AS (SELECT series_group, region_name AS name, MAX(series_id) AS series_id FROM m GROUP BY ALL)
    SELECT d.series_group, d.date, s.feature_id, n.series_id, v.value
    FROM d JOIN region_shapes s ON s.region_type = 'state' LEFT JOIN n ON n.series_group = d.series_group AND n.name = s.name
    LEFT JOIN v ON v.series_id = n.series_id AND v.date = d.date
    """
    assert_same(month, duck(base), sql)
