"""Web archives in seekable Zstandard bundles.

Every WARC record is a Zstandard frame of its own.  A bundle ends with the seek
table of the seekable Zstandard format, a skippable frame that lists the sizes
of all frames, so any record can be read without the ones before it and plain
Zstandard tools still read the whole file.  An index table maps each record's
identifier to its bundle, frame, and place in the decompressed frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import begin, land, shared_folder

# Payloads from this size on are stored once and revisited by their copies.
REVISIT_BYTES = 1000
# A frame is closed at this many bytes of records, a bundle at so many of frames.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 27
# Magic numbers of the seekable format: its skippable frame, and its footer.
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def record_uri(page_id: int) -> str:
    return f"urn:page:{page_id}"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str = DATE) -> bytes:
    """One WARC 1.1 record; a revisit names the page it refers to and has no payload."""
    revisit = refers_to is not None
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{record_uri(page_id)}>"),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s", "", url or "") or "about:blank"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(len(payload)))]
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{record_uri(refers_to)}>")]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record that starts at ``at``: its fields, its payload, and its end."""
    split = data.index(b"\r\n\r\n", at)
    first, *lines = data[at:split].decode().split("\r\n")
    if not first.startswith("WARC/"):
        raise ValueError(f"no record starts at {at}")
    fields = dict(line.split(": ", 1) for line in lines)
    end = split + 4 + int(fields["Content-Length"])
    return fields, data[data.index(b"\r\n\r\n", split + 4) + 4:end], end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists compressed and decompressed sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of an open bundle."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, size - 9 - 8 * count))[::2]
    offsets, at = [], 0
    for own in sizes:
        offsets.append((at, own))
        at += own
    return offsets


def _write_bundles(folder: str):
    schema = pa.schema([("folder", pa.string()), ("path", pa.string()), ("page_id", pa.int64()), ("frame", pa.int64()),
                        ("offset", pa.int64())])

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        packer = zstandard.ZstdCompressor(level=3)
        out, path, frames, held, size, written, index = None, "", [], [], 0, 0, []

        def close_frame():
            nonlocal held, size, written
            if held:
                data = packer.compress(b"".join(held))
                out.write(data)
                frames.append((len(data), size))
                held, size, written = [], 0, written + len(data)

        def close_bundle():
            nonlocal out, frames, written
            close_frame()
            out.write(seek_table(frames))
            out.close()
            out, frames, written = None, [], 0

        for batch in batches:
            for page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(path, compression=None)
                index.append((folder, path, page, len(frames), size))
                held.append(record(page, url, (html or "").encode(), digest, refers_to))
                size += len(held[-1])
                if size >= FRAME_BYTES:
                    close_frame()
                    if written >= BUNDLE_BYTES:
                        close_bundle()
            if index and out is None:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), schema.types)], schema=schema)
                index = []
        if out is not None:
            close_bundle()
        if index:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), schema.types)], schema=schema)

    return run


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write a WARC record for every page to bundles in a fresh shared folder.

    Returns the index: ``folder, path, page_id, frame, offset`` per record.  Of
    pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with
    the largest id is a response and the others are revisits that refer to it.
    A null page is an empty payload.  An empty table writes no bundle.  Tasks
    that run again write new bundles; only those of finished tasks are listed.
    """
    spark = begin(pages.sparkSession)
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    digests = land(pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"),
                                (F.octet_length("html") >= REVISIT_BYTES).alias("large")), "warc")
    kept = (digests.where("large").groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    revisits = digests.where("large").join(kept, "digest").where("page_id < first").select("page_id", "first").distinct()
    rows = pages.join(revisits, "page_id", "left").select(
        "page_id", "url", "html", F.sha1(F.col("html").cast("binary")).alias("digest"), "first")
    folder = shared_folder(spark, "warc")
    return land(rows.mapInArrow(_write_bundles(folder),
                                "folder string, path string, page_id long, frame long, offset long"), "warc")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records in ``index`` back, one frame at a time: ``page_id, url,
    payload_bytes, payload_digest, record_type, refers_to`` and ``payload``
    (binary, null for revisits), unless ``with_payload`` is off.

    Raises ``ValueError`` if a stored payload does not match its digest.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long") + ", payload binary" * with_payload
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def row(data: bytes, offset: int):
        fields, payload, _ = parse(data, offset)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        refers_to = fields.get("WARC-Refers-To")
        if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
        page = lambda uri: int(uri.strip("<>").rpartition(":")[2])
        return (page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(fields["X-Payload-Length"]), digest,
                fields["WARC-Type"], refers_to and page(refers_to), None if refers_to else payload)[:len(names)]

    def run(batches):
        for batch in batches:
            for folder, path, frames, offsets in zip(*(c.to_pylist() for c in batch.columns)):
                store, _ = fs.FileSystem.from_uri(folder)
                with store.open_input_file(path) as file:
                    places = read_seek_table(file)
                    at, size = places[frames]
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(file.read_at(size, at))
                rows = [row(data, o) for o in offsets]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    frames = index.groupBy("folder", "path", "frame").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    return frames.mapInArrow(run, schema)
