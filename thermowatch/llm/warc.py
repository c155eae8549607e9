"""Web archives: write pages as WARC records in ZIP packages, and read them back.

Every task writes one package with two stored members: the records, each
compressed by itself, and an index with the place of each record. A reader takes the
index first and then only the ranges it wants; nothing is unpacked to disk, and a large
package is read by many tasks.

Of pages with the same payload only one is written out, that with the largest page_id. The others
become revisit records, which name it and carry no payload.

A null html counts as an empty payload. A page without a page_id is written out in full and
is never revisited. Rows with equal page_id and payload are records of the same kind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm import zipped
from thermowatch.llm.tables import saved
from thermowatch.session import new_run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Compressed records that one task reads at once.
RANGE_BYTES = 16 << 20
PAGE_URN = "urn:page:"


def _store(uri: str):
    """The file system behind a URI, and the path there."""
    from pyarrow import fs

    # Hadoop writes local URIs with a single slash.
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, compressed. ``refers_to`` makes it a revisit without the payload."""
    name = f"{PAGE_URN}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        # A line end in an address would end the field.
        "WARC-Target-URI": (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages in ``folder``, a URI that all executors reach.

    Returns path, bytes and n_records of each package. A task that is run again writes another
    package, and only the one in the result counts. ``date`` is when the pages were fetched.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = (
        pages.select("page_id", "digest")
        .join(copies.where("n > 1").drop("n"), "digest")
        .where("page_id < refers_to")
        .distinct()
    )
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        places, at = [], 0
        with store.open_output_stream(f"{root}/{name}") as stream:
            with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as out:
                    for batch in batches:
                        for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                            record = _record(page_id, url, html.encode(), refers_to, date)
                            out.write(record)
                            places.append(f"{at} {len(record)}\n")
                            at += len(record)
                package.writestr(INDEX, "".join(places))
            size = stream.tell()
        if places:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "n_records": [len(places)]})

    return saved(rows.mapInArrow(run, "path string, bytes long, n_records long"), "archives")


def _ranges(archives: DataFrame) -> DataFrame:
    """path, start and the length of each record, for runs of records of ``RANGE_BYTES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size in ((p, s) for b in batches for p, s in zip(b["path"].to_pylist(), b["bytes"].to_pylist())):
            store, own = _store(path)
            with store.open_input_file(own) as file:
                found = {m.name: m for m in zipped.members(file, size)}
                if not (found[RECORDS].stored and found[INDEX].stored):
                    raise ValueError(f"{path} holds compressed members, which can't be read in ranges")
                index = zipped.read_range(file, zipped.data_start(file, found[INDEX]), found[INDEX].size)
                start = zipped.data_start(file, found[RECORDS])
            lengths, held = [], 0
            for line in index.decode().splitlines():
                lengths.append(int(line.split(" ")[1]))
                held += lengths[-1]
                if held >= RANGE_BYTES:
                    yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "lengths": [lengths]})
                    start, lengths, held = start + held, [], 0
            if lengths:
                yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "lengths": [lengths]})

    return archives.select("path", "bytes").mapInArrow(run, "path string, start long, lengths array<long>")


def parse_record(data: bytes) -> dict:
    """Fields of an uncompressed record: its header by lower-case names, and ``payload`` (None in a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode().split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    body = rest[: int(fields["content-length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    sizes = [x for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
    fields["payload_bytes"] = int(sizes[0].split(b":")[1]) if sizes else len(payload)
    fields["payload"] = None if fields["warc-type"] == "revisit" else payload
    return fields


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the packages that ``write_archives`` has listed.

    page_id, url, record_type, refers_to, payload_bytes, payload_digest and, with ``payloads``,
    the payload. A payload that doesn't have the digest in its header stops the job.
    """

    def number(uri: str | None) -> int | None:
        return int(uri[len(PAGE_URN) + 1 : -1]) if uri and uri.startswith(f"<{PAGE_URN}") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, lengths in ((p, s, n) for b in batches for p, s, n in zip(*(c.to_pylist() for c in b.columns))):
            store, own = _store(path)
            with store.open_input_file(own) as file:
                data = zipped.read_range(file, start, sum(lengths))
            rows, at = [], 0
            for length in lengths:
                record = parse_record(zlib.decompress(data[at : at + length], wbits=31))
                at += length
                digest, payload = record["warc-payload-digest"].removeprefix("sha1:"), record["payload"]
                if payload is not None and (digest_of(payload) != digest or len(payload) != record["payload_bytes"]):
                    raise ValueError(f"{record['warc-record-id']} in {path} is damaged")
                rows.append(
                    (
                        number(record["warc-record-id"]),
                        record["warc-target-uri"],
                        record["warc-type"],
                        number(record.get("warc-refers-to")),
                        record["payload_bytes"],
                        digest,
                        *([payload] if payloads else []),
                    )
                )
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    schema += ", payload binary" if payloads else ""
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    ranges = saved(_ranges(archives), "ranges")
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(run, schema)


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to packages, in a new shared folder unless one is given, and list all their records."""
    folder = folder or new_run_dir(pages.sparkSession, "packages")
    return read_archives(write_archives(pages, folder), payloads=False)
