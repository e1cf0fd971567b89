import base64
import gzip
import hashlib
import os

from wharf.llm.warc import archive_pages, find_captures, read_archive, url_key, write_archive

ROWS = [
    (3, "http://b.example.org/x", "<p>same</p>"),
    (1, "http://a.example.org/é y\r\nX: 1", "<p>same</p>"),
    (2, None, None),
    (4, "http://a.example.org/", ""),
    (5, "http://a.example.org/long", "é\r\n\r\nWARC/1.1\r\n" * 50_000),
    (6, "https://A.example.org/", "<p>other</p>"),
    (6, "https://A.example.org/", "<p>other</p>"),
    (None, "x", "<p>same</p>"),
    (None, "x", "<p>nowhere else</p>"),
]


def expected(rows, least=0):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = first.get(html or "") if len(data) >= least else None
        refers = None if refers == page else refers
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def listed(df):
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()), key=str)


def test_round_trip(spark, workdir):
    pages = spark.createDataFrame([(*r, "clash") for r in ROWS], "page_id bigint, url string, html string, digest string").repartition(3)
    for least in (0, 5, 10**6):
        write_archive(pages, f"{workdir}/{least}", least, block_lines=2)
        captures = read_archive(spark, f"{workdir}/{least}")
        assert listed(captures) == expected(ROWS, least)
        payloads = {r.page_id: r.payload for r in captures.where("record_type = 'response' and page_id is not null").collect()}
        assert all(payloads[p] == (html or "") for p, _, html in ROWS if p in payloads)


def test_lookup_finds_every_capture_of_a_url(spark, workdir):
    rows = [(i, f"http://www.example.org/{i % 7}", f"text {i}") for i in range(100)]
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{workdir}/a", block_lines=3)
    for k in range(8):
        found = list(find_captures(spark, f"{workdir}/a", f"https://www.example.org/{k}"))
        assert sorted((c["page_id"], c["payload"]) for c in found) == [(i, html) for i, url, html in rows if url.endswith(f"/{k}")]


def test_files_are_plain_warc(spark, workdir):
    write_archive(spark.createDataFrame(ROWS[:1], "page_id bigint, url string, html string"), f"{workdir}/a")
    (name,) = os.listdir(f"{workdir}/a/warc")
    text = gzip.open(f"{workdir}/a/warc/{name}").read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"<p>same</p>\r\n\r\n")


def test_keys_sort_by_site():
    assert url_key("HTTP://WWW.Example.org/A b?c#d") == "org,example,www)/A%20b?c#d"
    assert url_key("") == ")"


def test_sample_tables_and_empty_table(spark, data_root, workdir):
    path = f"{data_root}/sf0.01"
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{path}/pages.parquet").collect()]
    assert listed(archive_pages(spark, path)) == expected(rows)
    write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{workdir}/none")
    assert read_archive(spark, f"{workdir}/none").count() == 0
