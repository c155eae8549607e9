"""Packages written and read back, and the directory parser against the standard library's writer."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pytest

from thermowatch.llm import warc, zipped


def test_records_come_back_whole(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 300)
    htmls = {1: "<p>a", 2: "<p>a", 3: None, 4: "", 5: "x\r\n\r\ny é😀", 6: "<p>a", 7: "long " * 300_000, -8: "alone"}
    rows = [(i, f"http://host/{i}", h, "x") for i, h in htmls.items()]
    rows += [(None, None, "<p>a", "x"), (9, "http://host/\r\nWARC-Type: revisit", "twice", "x")]
    rows += [rows[-1], (10, "", "hot", "x")] + [(i, "", "hot", "x") for i in range(11, 400)]
    # Columns of the same names as the operator's own must not disturb it.
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    found = warc.read_archives(warc.write_archives(pages.repartition(3), scratch_dir)).collect()
    assert len(found) == len(rows)
    payloads = {r.page_id: r.payload for r in found if r.record_type == "response"}
    last = {(h or ""): max(i for i, _, o, _ in rows if i is not None and (o or "") == (h or "")) for _, _, h, _ in rows}
    want = {(i, last[h or ""]) for i, _, h, _ in rows if i is not None}
    assert {(r.page_id, r.refers_to or r.page_id) for r in found if r.page_id is not None} == want
    for r in found:
        html = next(h or "" for i, _, h, _ in rows if i == r.page_id).encode()
        assert r.payload_bytes == len(html)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (r.payload is None) == (r.record_type == "revisit")
        assert payloads[r.refers_to or r.page_id] == html
    assert warc.archived(pages.limit(0)).count() == 0


def big_package(monkeypatch, members: dict[str, bytes], limit: int, comment: bytes) -> bytes:
    """A package whose writer takes every size above ``limit`` for one that needs 64 bits."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = comment
        for name, data in members.items():
            with package.open(name, "w", force_zip64=True) as member:
                member.write(data)
    return out.getvalue()


@pytest.mark.parametrize("limit", [10, 150, 1 << 31])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06 is no end record here, though it looks like one"])
def test_members_of_either_directory(monkeypatch, limit, comment):
    want = {"a/é.warc": b"first" * 50, "empty": b"", "c": b"PK\x01\x02"}
    data = big_package(monkeypatch, want, limit, comment)
    file = io.BytesIO(data)
    found = zipped.members(file, len(data))
    assert all(m.stored for m in found)
    assert {m.name: zipped.read_range(file, zipped.data_start(file, m), m.size) for m in found} == want


def test_damaged_packages_are_refused():
    for data in (b"", b"no package", b"PK\x05\x06" + b"\xff" * 18):
        with pytest.raises(ValueError):
            zipped.members(io.BytesIO(data), len(data))
