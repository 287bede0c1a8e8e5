import base64
import hashlib

from searchlink.llm.warc import assemble_captures, read_records, write_archive
from searchlink.sources.tables import work_dir

# Payloads that look like archive structure must not confuse the reader.
PAGES = [
    (1, "http://a.org/1", "same"), (2, "http://a.org/2\r\nX: y", "same"), (3, None, None), (4, "http://a.org/4", ""),
    (5, "http://é.org/", "WARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n\r\nWARC/1.1\n\n\n"), (6, "u", "é" * 60_000), (6, "u", "é" * 60_000), (None, "n", "lonely"),
]


def test_captures_come_back_whole(spark):
    path = work_dir(spark, "test-archive")
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    out = assemble_captures(read_records(spark, path)).collect()
    assert len(out) == len(PAGES)
    by_page = {}
    for r in out:
        by_page.setdefault(r.transaction.split(":")[2], []).append(r)
    for page, url, html in PAGES:
        for r in by_page[str(page) if page else ""]:
            payload = (html or "").encode()
            assert r.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert r.metadata.fields == f"payload-length: {len(payload)}\r\n" and r.request.request.startswith("GET ")
            if page in (1, 3):
                assert r.response.type == "revisit" and r.response.payload is None
                assert r.response.refers_to == by_page["2" if page == 1 else "4"][0].response.record_id
            else:
                assert r.response.type == "response" and bytes(r.response.payload) == payload
    assert len(by_page["6"]) == 2


def test_empty_table(spark):
    path = work_dir(spark, "test-archive")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    assert assemble_captures(read_records(spark, path)).collect() == []
