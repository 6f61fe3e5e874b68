"""Observation requests with made-up series: settings, reasons for rejection, orders and pages."""

import datetime as dt

from revisio.operators.requests import answer_requests, check_requests

D = dt.date
OPEN = D(9999, 12, 31)
OBS = "series_id string, date date, realtime_start date, realtime_end date, value double"


def _series(spark):
    return spark.createDataFrame([("M", "M"), ("A", "a")], "series_id string, frequency_short string")


def _obs(spark):
    return spark.createDataFrame([
        ("M", D(2020, 1, 1), D(2020, 2, 1), D(2020, 2, 14), 10.0),
        ("M", D(2020, 1, 1), D(2020, 2, 15), OPEN, 20.0),
        ("M", D(2020, 1, 1), D(2020, 2, 15), OPEN, 20.0),  # a copy
        ("M", D(2020, 2, 1), D(2020, 3, 1), OPEN, 30.0),
        ("M", D(2020, 4, 1), D(2020, 5, 1), D(2020, 5, 9), None),
        ("M", D(2020, 4, 1), D(2020, 5, 10), OPEN, 60.0),
        ("A", D(2020, 1, 1), D(2021, 1, 5), OPEN, 7.0),
        ("X", D(2020, 1, 1), D(2021, 1, 5), OPEN, 9.0),
    ], OBS)


def test_rejected_requests_name_their_reason(spark):
    wishes = [
        ("ok", "M", " Q ", "SUM", "CHG", "2020-03-01, ,"), ("defaults", "M", None, " ", None, None),
        ("unknown series", "Z", "q", "avg", "lin", ""), ("unknown series", None, "q", "avg", "lin", ""),
        ("unknown frequency", "M", "fortnight", "avg", "lin", ""), ("finer than stored", "A", "wef", "avg", "lin", ""),
        ("unknown method", "M", "q", "median", "lin", ""), ("unknown units", "M", "q", "avg", "%", ""),
        ("unreadable vintage", "M", "q", "avg", "lin", "2020-03-01,2020-2-1"), ("unreadable vintage", "M", "q", "avg", "lin", "2020-02-30"),
    ]
    fields = "request_id string, series_id string, frequency string, method string, units string, vintages string"
    checked = check_requests(spark.createDataFrame(wishes, fields), _series(spark)).collect()
    assert len(checked) == len(wishes)
    assert all(r.reason == (None if r.request_id in ("ok", "defaults") else r.request_id) for r in checked)


def test_each_request_gets_its_own_answer(spark):
    fields = "request_id int, series_id string, frequency string, method string, units string, vintages string, releases string"
    fields += ", start date, descending boolean, offset long, size long"
    wishes = [
        (1, "M", None, None, "pch", "2020-02-10,2020-03-05", None, None, None, None, None),
        (2, "M", "q", "sum", None, "2020-06-01", None, None, None, None, None),
        (3, "M", None, None, None, "2020-06-01", "first", None, None, None, None),
        (4, "M", None, None, None, "2020-02-15,2020-03-01,2020-03-02", "changed", None, None, None, None),
        (5, "M", None, None, None, None, None, None, True, 1, 1),
        (6, "M", None, None, "chg", None, None, D(2020, 2, 1), None, None, None),
        (7, "A", None, None, None, "2020-12-31", None, None, None, None, None),
        (8, "A", "q", None, None, None, None, None, None, None, None),
    ]
    requests = spark.createDataFrame(wishes, fields)
    want = {
        1: [(D(2020, 2, 10), D(2020, 1, 1), None), (D(2020, 3, 5), D(2020, 1, 1), None), (D(2020, 3, 5), D(2020, 2, 1), 50.0)],
        2: [(D(2020, 6, 1), D(2020, 1, 1), 50.0), (D(2020, 6, 1), D(2020, 4, 1), 60.0)],
        3: [(D(2020, 6, 1), D(2020, 1, 1), 10.0), (D(2020, 6, 1), D(2020, 2, 1), 30.0), (D(2020, 6, 1), D(2020, 4, 1), None)],
        4: [(D(2020, 2, 15), D(2020, 1, 1), 20.0), (D(2020, 3, 1), D(2020, 2, 1), 30.0)],
        5: [(OPEN, D(2020, 2, 1), 30.0)],
        6: [(OPEN, D(2020, 2, 1), 10.0), (OPEN, D(2020, 4, 1), None)],
    }
    for chosen in (requests, requests.filter("request_id = 1"), requests.filter("request_id > 6")):
        ids = [r.request_id for r in chosen.collect()]
        got = answer_requests(_obs(spark), check_requests(chosen, _series(spark))).collect()
        for n in ids:
            rows = sorted((r.vintage, r.period, r.value) for r in got if r.request_id == n)
            assert rows == want.get(n, []), n
        assert all(r.position == (2 if r.request_id == 5 else None) for r in got)
