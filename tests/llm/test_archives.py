"""ARC parsing and WARC writing on archives made up for the tests."""

import gzip

import pytest

from carelake.llm import archives

OPENING = b"1 0 Archive\nURL IP-address Archive-date Content-type Archive-length\n"
VERSION_1 = b"filedesc://a.arc 0.0.0.0 19970101000000 text/plain %d\n%s\n" % (len(OPENING), OPENING)
VERSION_2 = b"filedesc://b.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 b.arc 12\n2 0 Archive\n\n"


def test_both_versions_and_damage():
    one = VERSION_1 + b"http://a/ 1.2.3.4 19970102 text/html 5\nab\ncd\nhttp://b/ 1.2.3.4 19970103 text/html 0\n\n"
    assert [(r["url"], r["block"]) for r in archives.arc_records(one)] == [(b"http://a/", b"ab\ncd"), (b"http://b/", b"")]
    two = VERSION_2 + b"http://a/ 1.2.3.4 19970102 text/html 200 - - 9 b.arc 2\nhi\n"
    assert [r["block"] for r in archives.arc_records(gzip.compress(two[:50]) + gzip.compress(two[50:]))] == [b"hi"]
    assert list(archives.arc_records(b"")) == []
    for damaged in (one[:-60], one + b"http://c/ nonsense\n", VERSION_1.replace(b"\n1 0", b"\n7 0")):
        with pytest.raises(ValueError):
            list(archives.arc_records(damaged))


def test_converted_records(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n\xff\xfe raw"
    record = lambda url, date, block: b"%s 1.2.3.4 %s text/html %d\n%s\n" % (url, date, len(block), block)
    first = VERSION_1 + record(b"http://a/", b"19970105000000", http) + record(b"http://n/", b"19970101000000", b"note")
    later = VERSION_1 + record(b"http://b/", b"19970104000000", http) + record(b"http://b/", b"19970104000000", http)
    table = spark.createDataFrame([("1", first), ("2", later), ("3", None), ("4", b"")], "path string, content binary")
    found = archives.convert_archives(table, f"{tmp_path}/warc").collect()
    kinds = sorted((r["uri"], r["record_type"], r["payload_bytes"], r["refers_to_uri"]) for r in found if r["uri"] != "http://b/")
    assert kinds == [("http://a/", "revisit", 6, "http://b/"), ("http://n/", "resource", 4, None)]
    assert sorted(r["record_type"] for r in found if r["uri"] == "http://b/") == ["response", "revisit"]
    assert len({r["payload_digest"] for r in found}) == 2
