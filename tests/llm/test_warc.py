import gzip
import hashlib
from base64 import b32encode

import pytest

from cartograph.llm import files, warc
from cartograph.session import scratch_folder

SCHEMA = "page_id long, url string, html string, payload string"
PAGES = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://a.example/y", "<p>é</p>"), (3, None, None), (4, "http://b.example/\r\nX: 1", ""), (5, "http://b.example/long", "long <b>\r\n\r\n" * 50_000), (6, "http://a.example/z", "<p>é</p>")]


def test_archives_return_every_page(spark):
    folder = scratch_folder(spark, "archives")
    warc.archive_pages(spark.createDataFrame([(*p, "x") for p in PAGES], SCHEMA).repartition(3), folder)
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, folder).collect()}
    kinds = {i: (r.record_type, r.refers_to) for i, r in rows.items()}
    assert kinds == {1: ("revisit", "urn:page:6"), 2: ("revisit", "urn:page:6"), 3: ("revisit", "urn:page:4"), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for i, url, html in PAGES:
        payload = (html or "").encode()
        assert rows[i].payload_digest == b32encode(hashlib.sha1(payload).digest()).decode() and rows[i].payload_bytes == len(payload)
        assert rows[i].payload == (None if rows[i].record_type == "revisit" else payload)
        assert rows[i].target_uri == (url and url.replace("\r\n", " "))
    with files.open_input(files.sizes(folder, warc.SUFFIX)[0][0]) as source:  # any gzip reader can open them
        assert gzip.decompress(source.read()).startswith(b"WARC/1.1\r\n")

    wanted = warc.read_archives(spark, folder).where("record_type = 'response' AND target_uri LIKE 'http://b%' AND payload_bytes > 5")
    assert [r.record_id for r in wanted.collect()] == ["urn:page:5"]


def test_skipped_records_stay_packed(spark, tmp_path):
    row = {"record_id": "urn:page:1", "record_type": "response", "record_date": "2024-01-01T00:00:00Z", "payload": bytes(range(256)) * 4000}
    packed = warc.pack_record(row)
    damaged = bytearray(packed + warc.pack_record(row | {"record_id": "urn:page:2"}))
    damaged[len(packed) // 2 : len(packed) - 100] = bytes(len(packed) - 100 - len(packed) // 2)  # made-up damage within the first payload
    path = tmp_path / "a.warc.gz"
    path.write_bytes(damaged)
    with files.open_input(str(path)) as source:
        records = list(warc.read_records(source, lambda r: r["record_id"] == "urn:page:2", True))
    assert [r["payload"] for r in records] == [row["payload"]]


def test_small_payloads_and_empty_table(spark):
    folder = scratch_folder(spark, "archives")
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], SCHEMA)
    warc.archive_pages(pages, folder, min_revisit_bytes=1)
    assert warc.read_archives(spark, folder, "record_type string").where("record_type = 'revisit'").count() == 2
    empty = scratch_folder(spark, "archives")
    warc.archive_pages(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def record(kind, headers, block, name="WARC-Type"):
    lines = [f"{name}: {kind}", *headers, f"content-length: {len(block)}"]
    return ("WARC/1.0\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [True, False])
def test_archives_of_other_programs(spark, packed):
    """Made-up records of every kind, as gzip members without a skip length or not packed."""
    html = b"<p>a</p>\r\n\r\n" * 3000
    http = ["Content-Type: application/http; msgtype=response", "WARC-Target-URI: <http://a.example/>", "WARC-Date: 2024-01-01T00:00:00Z"]
    parts = [
        record("warcinfo", ["WARC-Record-ID: <urn:1>", "Content-Type: application/warc-fields"], b"software: made up\r\n"),
        record("request", ["WARC-Record-ID: <urn:2>", *http], b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        record("response", ["WARC-Record-ID: <urn:3>", *http], b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n" + html, name="warc-type"),
        record("metadata", ["WARC-Record-ID: <urn:4>", "WARC-Refers-To: <urn:3>"], b""),
        record("revisit", ["WARC-Record-ID: <urn:5>", "WARC-Refers-To: <urn:3>", *http], b"HTTP/1.1 200 OK\r\nContent-Length: 42000\r\n\r\n"),
    ]
    folder = scratch_folder(spark, "archives")
    path, out = files.create(folder, ".warc.gz" if packed else ".warc")
    with out:
        out.write(b"".join(map(gzip.compress, parts) if packed else parts))
    rows = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(spark, folder).collect()}
    assert rows == {
        "urn:1": ("warcinfo", None, 19, b"software: made up\r\n"),
        "urn:2": ("request", None, 0, b""),
        "urn:3": ("response", None, len(html), html),
        "urn:4": ("metadata", "urn:3", 0, b""),
        "urn:5": ("revisit", "urn:3", 42000, None),
    }
    assert warc.read_archives(spark, folder, "record_id string, record_type string").where("record_type = 'response'").first().record_id == "urn:3"


def test_files_of_lost_tasks_are_no_records(spark):
    folder = scratch_folder(spark, "archives")
    warc.archive_pages(spark.createDataFrame([(*p, "x") for p in PAGES], SCHEMA), folder)
    _, out = files.create(f"{folder}/_writing-lost", warc.SUFFIX)
    with out:
        out.write(warc.pack_record({"record_id": "urn:page:1", "record_type": "response", "record_date": "", "payload": b"again"})[:60])
    assert sorted(r.record_id for r in warc.read_archives(spark, folder, "record_id string").collect()) == [f"urn:page:{p[0]}" for p in PAGES]
