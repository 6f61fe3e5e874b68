"""Archives read back and compared with the pages they hold. The pages are made up for the test."""

import hashlib

import zstandard
from pyspark.sql import functions as F

from revisio.llm import web_archive as wa

SCHEMA = "page_id long, url string, html string, payload string"


def expected(pages: list[tuple]) -> dict:
    first = {}
    for page_id, _, html in pages:
        if len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    result = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        original = first.get(html, page_id)
        kind = ("response", None) if original == page_id else ("revisit", original)
        result[page_id] = (kind[0], len(data), hashlib.sha256(data).hexdigest(), kind[1])
    return result


def test_pages_come_back_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "NEAR", 50)
    urls = ["http://b.example.com/a?x=1#f", "https://B.example.com", None, "no url", "http://u@a.example.org:80/é /\n\t", ""]
    texts = [None, "", "é" * 50, "x" * 99, "same " * 40, "WARC/1.1\r\n\r\nend\r\n", "<p>" + "long " * 50_000]
    pages = [(n, urls[n % 6], texts[n % 7]) for n in range(3000)] + [(n, "http://hot.example.com", f"page {n} " * 20) for n in range(3000, 5000)]
    path = f"{tmp_path}/an archive"
    table = spark.createDataFrame([(*p, "other") for p in pages], SCHEMA)
    wa.write_archive(table.repartition(4), path)
    found = wa.read_captures(spark, path, table).collect()
    assert len(found) == len(pages)
    assert {r.page_id: tuple(r)[1:5] for r in found} == expected(pages)
    assert all(r.payload == (pages[r.page_id][2] or "") for r in found if r.record_type == "response")
    one = wa.read_captures(spark, path, table.filter(F.col("page_id").isin(4321, 2)), payloads=False).collect()
    assert sorted(r.page_id for r in one) == [2, 4321]
    assert wa.read_captures(spark, path, spark.createDataFrame([(1, "http://nowhere", "")], SCHEMA.rpartition(",")[0])).collect() == []


def test_files_are_plain_zstandard(spark, tmp_path):
    wa.write_archive(spark.createDataFrame([(1, "http://a.example", "one", ""), (2, "http://b.example", "two", "")], SCHEMA), str(tmp_path))
    text = b""
    for file in sorted(tmp_path.glob("records/part-*")):
        text += zstandard.ZstdDecompressor().stream_reader(file.read_bytes(), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2 and text.endswith(b"\r\n\r\ntwo\r\n\r\n")


def test_repeated_ids_nulls_and_no_pages(spark, tmp_path):
    same = "copy " * 30
    rows = [(1, "http://a", same, ""), (1, "http://a", same, ""), (1, "http://a", "other", ""), (None, "http://a", same, ""), (5, "http://a", same, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    wa.write_archive(table, f"{tmp_path}/some")
    found = wa.read_captures(spark, f"{tmp_path}/some", table, payloads=False).collect()
    kinds = sorted((str(r.page_id), r.record_type, r.payload_bytes, r.refers_to) for r in found)
    assert kinds == [("1", "response", 5, None), ("1", "response", 150, None), ("1", "response", 150, None)] + [
        ("5", "revisit", 150, 1),
        ("None", "revisit", 150, 1),
    ]
    wa.write_archive(table.limit(0), f"{tmp_path}/none")
    assert wa.read_captures(spark, f"{tmp_path}/none", table).collect() == []
