import base64
import hashlib

import pytest

from sprintlake.llm.warc import parse_record, read_records, warc_record, write_archives

TYPE = "page_id long, url string, html string, digest int, original int"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rows = [
        (1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, "http://a/3", "same"), (4, None, None), (5, "", ""),
        (6, "http://a/\r\n6", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (7, "http://é/", "é" * 50_000),
        (None, "http://a/8", "same"), (9, "http://a/9", "twice"), (9, "http://a/9", "twice"),
    ]
    pages = spark.createDataFrame([(*r, 1, 1) for r in rows], TYPE).repartition(3)
    return rows, write_archives(pages, tmp_path_factory.mktemp("archive").as_uri())


def test_round_trip(archived):
    rows, index = archived
    read = read_records(index).collect()
    assert len(read) == len(rows)
    by_id = {r["page_id"]: r for r in read}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in by_id.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None),
        6: ("response", None), 7: ("response", None), None: ("response", None), 9: ("response", None),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record = by_id[page_id]
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record["payload"] == (None if record["record_type"] == "revisit" else payload)


def test_selected_records_are_read_alone(archived):
    _, index = archived
    assert [r["page_id"] for r in read_records(index.where("page_id = 7")).collect()] == [7]
    assert read_records(index.where("page_id = 100")).count() == 0


def test_small_payloads_can_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    index = write_archives(pages, tmp_path.as_uri(), min_revisit_bytes=3)
    assert {r["page_id"]: r["record_type"] for r in index.collect()} == {
        1: "response", 2: "response", 3: "revisit", 4: "response",
    }
    assert write_archives(pages.limit(0), tmp_path.as_uri()).count() == 0


def test_header_lines_end_where_they_should():
    record = warc_record(1, "http://a/\r\nWARC-Type: metadata", b"x", "D", None)
    assert parse_record(record)["url"] == "http://a/%0D%0AWARC-Type:%20metadata"
    assert record.endswith(b"\r\n\r\n") and b"Content-Length: " in record
