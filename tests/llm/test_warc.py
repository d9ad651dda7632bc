import gzip
import hashlib
import io

import pytest

from shopfloor.llm import warc

PAGES = [(1, "http://a", "x" * 2000), (7, "http://b\r\nX: 1", "x" * 2000), (3, None, "x" * 2000), (4, "http://c", "short"),
         (5, "http://d", "short"), (6, "http://é", None), (7, "http://b", "x" * 2000), (None, "http://e", "x" * 2000),
         (9, "http://f", "é\r\n\r\n" * 50_000), (10, "", "")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)


def test_round_trip(pages, tmp_path):
    archives = warc.write_archives(warc.mark_revisits(pages), f"{tmp_path}/archives")
    found = warc.read_archives(archives).collect()
    name = lambda i: f"urn:page:{'' if i is None else i}"
    payload = lambda html: (html or "").encode()
    revisits = {1: "urn:page:7", 3: "urn:page:7"}
    expected = [(name(i), "revisit" if i in revisits else "response", revisits.get(i), len(payload(html)),
                 hashlib.sha1(payload(html)).hexdigest(), None if i in revisits else payload(html)) for i, _, html in PAGES]
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
            None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all(r.verified for r in found if r.record_type == "response")


def test_damage_is_noticed():
    record = warc.page_record(1, "http://a", "hello", None)
    wrong = gzip.compress(record) + gzip.compress(record.replace(b"hello", b"jello"))
    assert [r[6] for r in warc.read_records(io.BytesIO(wrong))] == [True, False]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(gzip.compress(record)[:-20])))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(record[:-10]))))


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(none), f"{tmp_path}/none")).count() == 0
