"""ARC parsing by version, and round trips through WARC files."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from footfall.llm import archives

V1 = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    about, more = (V1, b"") if version == 1 else (V2, b" 200 - - 0 x.arc")
    data = b"filedesc://x%d.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (version, more, len(about), about)
    for url, body in records:
        data += b"%s 192.0.2.9 20010203040506 text/html%s %d\n%s\n" % (url, more, len(body), body)
    return data


def test_round_trip_of_both_versions(spark, scratch_dir):
    head = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n"
    large, trap = b"\xc3\xa9\r\n\r\nWARC/1.1\r\n\n" * 90, b"WARC/1.1\r\nContent-Length: 5\r\n\r\n"
    first = [(b"http://a/1", head + large), (b"http://a/2 with space", head), (b"http://a/3", head + trap), (b"http://a/4", b"no header")]
    second = [(b"http://b/5", head + large), (b"http://b/6", head + b"small"), (b"http://b/7", head + b"small")]
    files = [("1", bytearray(arc(1, first))), ("2", bytearray(arc(2, second))), ("3", bytearray(arc(1, [])))]
    for name, data in files:
        with open(f"{scratch_dir}/{name}.arc", "wb") as out:
            out.write(data)
    records = archives.read_arc(spark, f"{scratch_dir}/*.arc")
    archives.write_warc(records, f"{scratch_dir}/warc", newest=F.col("url"))
    found = {r.url: r for r in archives.read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert set(found) == {u.decode() for u, _ in first + second}
    bodies = {u.decode(): b.removeprefix(head) for u, b in first + second}
    for url, r in found.items():
        assert r.payload_digest == "sha1:" + hashlib.sha1(bodies[url]).hexdigest()
        assert r.payload_length == len(bodies[url]) and r.date == "2001-02-03T04:05:06Z"
        assert r.payload == (b"" if r.type == "revisit" else bodies[url])
    assert {u for u, r in found.items() if r.type == "revisit"} == {"http://a/1"}
    assert found["http://a/1"].refers_to == found["http://b/5"].record_id and found["http://a/1"].refers_to_url == "http://b/5"
    assert found["http://a/4"].type == "resource"
    assert len({r.record_id for r in found.values()}) == 7


def test_record_longer_than_its_file():
    data = arc(1, [(b"http://a/", b"HTTP/1.0 200 OK\r\n\r\nwhole text")])[:-6]
    (record,) = archives.arc_records("x", data)
    assert record[6] is True and record[8] == b"whole"
    assert list(archives.arc_records("x", b"")) == []
