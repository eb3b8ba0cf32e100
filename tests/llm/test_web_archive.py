import gzip

import pytest

from panelrank.llm.web_archive import arc_records, convert_archives, digest_of, read_warc
from panelrank.session import work_path

ONE = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
TWO = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
FIRST = b"filedesc://old.arc 0.0.0.0 19961001000000 text/plain %d\n%s" % (len(ONE), ONE)
SECOND = b"filedesc://new.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 new.arc %d\n%s" % (len(TWO), TWO)


def web(body):
    return b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + body


def one(url, date, block):
    return f"\n{url} 192.0.2.1 {date} text/html {len(block)}\n".encode() + block


def two(url, date, block):
    return f"\n{url} 192.0.2.1 {date} text/html 200 - - 5 new.arc {len(block)}\n".encode() + block


def test_both_versions_become_warc_and_repeats_revisit_the_first(spark):
    tricky = b"text\r\n\r\nWARC/1.1\r\n\xff\x00 more\n"
    old = FIRST + one("http://a/1 2", "19970101000000", web(tricky)) + one("dns:a", "19970102000000", b"a 192.0.2.1")
    new = SECOND + two("http://b/", "19960101120000", web(tricky)) + two("http://c/", "20020101000000", web(b"")) + two("http://d/", "20030101000000", web(b"")) + two("http://e/", "2004", web("é".encode() * 90000))
    archives = spark.createDataFrame([("old", old), ("new", gzip.compress(new)), ("none", b""), ("null", None)], "path string, content binary")
    path = work_path(spark, "test-warc")
    convert_archives(archives, path)
    got = {r.uri: r for r in read_warc(spark, path).collect() if r.record_type != "warcinfo"}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a/1 2": "revisit", "dns:a": "resource", "http://b/": "response", "http://c/": "response",
        "http://d/": "revisit", "http://e/": "response"}
    assert bytes(got["http://b/"].payload) == tricky and got["http://a/1 2"].payload is None
    assert got["http://a/1 2"].refers_to == got["http://b/"].record_id and got["http://a/1 2"].payload_bytes == len(tricky)
    assert got["http://c/"].payload_digest == digest_of(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert got["http://e/"].date == "2004-01-01T00:00:00Z" and got["http://e/"].payload_bytes == 180000
    other = work_path(spark, "test-warc")
    convert_archives(archives, other, smallest_revisit=1)
    assert sum(r.record_type == "revisit" for r in read_warc(spark, other).collect()) == 1
    nothing = work_path(spark, "test-warc")
    convert_archives(archives.limit(0), nothing)
    assert read_warc(spark, nothing).count() == 0


def test_unknown_version_is_refused():
    with pytest.raises(KeyError):
        list(arc_records(b"filedesc://x 0 0 text/plain 4\n9 0\n\nhttp://a b c d e 0\n"))
