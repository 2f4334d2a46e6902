"""Unpacking log archives, against a plain-Python reading of the same bytes.

The archives are built by the test: CRLF line ends, short and long lines,
empty lines, a member that is not ``.csv`` and a truncated archive.
"""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pyarrow as pa

from filingscope.sources.archives import _unpack, archive_lines, typed_archive_lines, unreadable_archives

HEADER = "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler,browser"


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _archives(spark):
    good = _zip({"log20160101.csv": "\r\n".join([
        HEADER,
        "1.2.3.abc,2016-01-01,00:00:01,0.0,100.0,0000000100-15-000001,.txt,200.0,5,0,0,0,0,0,",
        "",
        "1.2.3.abc,2016-01-01,00:00:02,0,100,0000000100-15-000001,.txt,404,5,0,0,0,0,0",
        "1.2.3.abd,2016-01-01,00:00:03,0,100,acc,.txt,200,5,0,0,0,0,0,win,extra",
        "nocommas"]) + "\r\n", "notes.txt": "ignored"})
    second = _zip({"log20160102.csv": HEADER + "\n9.9.9.zzz,2016-01-02,10:00:00,0,7,a,b,301,1,0,0,0,0,0,"})
    broken = good[: len(good) // 2]
    rows = [("good.zip", bytearray(good)), ("second.zip", bytearray(second)),
            ("broken.zip", bytearray(broken))]
    return spark.createDataFrame(rows, "archive_name string, content binary")


def _expected_lines(name: str, content: bytes):
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for member in z.namelist():
            if not member.endswith(".csv"):
                continue
            lines = z.read(member).decode("utf-8").split("\n")[1:]
            number = 0
            for line in lines:
                line = line[:-1] if line.endswith("\r") else line
                if line:
                    number += 1
                    out.append((name, member, number, line, line.count(",") + 1))
    return out


def test_archive_lines_match_plain_reading(spark):
    archives = _archives(spark)
    got = sorted(tuple(r) for r in archive_lines(archives).collect())
    want = []
    for r in archives.collect():
        if r["archive_name"] != "broken.zip":
            want += _expected_lines(r["archive_name"], bytes(r["content"]))
    assert got == sorted(want)
    assert [r["archive_name"] for r in unreadable_archives(archives).collect()] == ["broken.zip"]


def test_typed_archive_lines(spark):
    rows = {(r["archive_name"], r["line_number"]): r
            for r in typed_archive_lines(_archives(spark)).collect()}
    assert len(rows) == 5
    first = rows[("good.zip", 1)]
    assert (first["cik"], first["code"], first["time_zone"], first["browser"]) == (100, 200, 0, None)
    assert rows[("good.zip", 2)]["browser"] is None
    assert rows[("good.zip", 3)]["browser"] == "win"
    assert rows[("good.zip", 4)]["ip_address"] == "nocommas"
    assert rows[("good.zip", 4)]["access_date"] is None


def test_member_far_larger_than_memory_use():
    """Unpacking a member of 50 MB takes a few MB."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z, z.open("log20160101.csv", "w") as member:
        member.write(HEADER.encode() + b"\n")
        piece = b"1.2.3.abc,2016-01-01,00:00:01,0,100,0000000100-15-000001,.txt,200,5,0,0,0,0,0,\n" * 10_000
        for _ in range(60):
            member.write(piece)
    archive = pa.RecordBatch.from_pydict({"archive_name": ["long.zip"], "content": [buf.getvalue()]})
    tracemalloc.start()
    lines = sum(len(batch) for batch in _unpack(iter([archive])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == 600_000
    assert peak < 20 << 20


def test_wrong_checksum_gives_no_lines(spark):
    """The last bytes of the second member are damaged; the first one is whole."""
    good = bytearray(_zip({"a.csv": HEADER + "\nx,y", "b.csv": HEADER + "\n" + "1,2,3\n" * 5000}))
    good[good.rindex(b"PK\x01\x02", 0, good.rindex(b"PK\x01\x02")) - 3] ^= 0xFF
    stored = spark.createDataFrame([("bad.zip", good), ("none.zip", None)], "archive_name string, content binary")
    assert archive_lines(stored).count() == 0
    assert {r[0] for r in unreadable_archives(stored).collect()} == {"bad.zip", "none.zip"}
