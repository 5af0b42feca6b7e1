"""Web archives of odd pages, and equal bytes on a rerun (all pages are made up)."""

from __future__ import annotations

import hashlib
from pathlib import Path

from cinelens.llm import warc
from cinelens.session import work_path

PAGES = "page_id long, url string, html string, digest string"


def folder(spark) -> str:
    return warc._with_scheme(spark, work_path(spark, "archives", unique=True))


def archived(spark, rows: list[tuple]) -> list:
    place = folder(spark)
    return warc.read_archives(warc.write_archives(spark.createDataFrame(rows, PAGES), place), place).collect()


def test_pages_without_ids_keep_their_payload(spark):
    rows = [(None, "a", "<p>same</p>", "x"), (None, "b", "<p>same</p>", "x"), (None, "c", "both", "x"), (4, "d", "both", "x"), (4, "d", "both", "x")]
    found = {(r.page_id, r.url, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in archived(spark, rows)}
    assert found == {(None, "a", "response", None, b"<p>same</p>"), (None, "b", "response", None, b"<p>same</p>"),
                     (None, "c", "revisit", 4, None), (4, "d", "response", None, b"both")}
    assert archived(spark, []) == []


def test_two_runs_write_equal_files(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 20_000)
    pages = spark.createDataFrame([(n * n, f"u{n}", f"<p>{n % 900}</p>" * 30, None) for n in range(1000)], PAGES)
    digests = []
    for parts in (3, 7):
        place = folder(spark)
        files = [row.file for row in warc.write_archives(pages.repartition(parts), place).collect()]
        digests.append({name: hashlib.sha1(Path(place.removeprefix("file://"), name).read_bytes()).hexdigest() for name in files})
    assert digests[0] == digests[1] and len(digests[0]) > 10
