"""WARC archives: one gzip member per record, written and read in parallel by byte ranges."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm.frames import read_frames, write_frames
from splitlens.sources.scratch import write_once

#: How every gzip member begins: magic and deflate. Flags, time and more fields differ between writers.
MEMBER = bytes.fromhex("1f8b08")
#: Last byte of a gzip member whose text is under 16 MiB; an empty member after a longer one has it too.
LAST = b"\x00"
GZIP = 16 + zlib.MAX_WBITS
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD = (
    "file string, record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def mark_revisits(pages: DataFrame, record_id: str, payload: str, least_bytes: int = 100) -> DataFrame:
    """Adds `payload_digest`, `payload_bytes` and `refers_to` to rows with a payload.

    Among rows whose payloads are equal and hold at least `least_bytes`, the others refer to that with
    the smallest `record_id`. Only digests that occur more than once are joined back.
    """
    rows = pages.withColumn("payload_digest", F.sha2(payload, 256)).withColumn("payload_bytes", F.octet_length(payload).cast("long"))
    firsts = (
        rows.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min(record_id).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return rows.join(firsts, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col(record_id) > F.col("first"), F.col("first"))
    ).drop("first")


def compress_member(text: bytes) -> bytes:
    """One gzip member that seldom holds MEMBER but at its start, so that readers need not put parts back.

    An incompressible payload, such as a gzip file, is stored as it is and would show those bytes. A
    flush in their midst puts the head of a new block between them.
    """
    pack = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    start, *rest = text.split(MEMBER)
    member = [pack.compress(start)]
    for part in rest:
        member += [pack.compress(MEMBER[:1]), pack.flush(zlib.Z_SYNC_FLUSH), pack.compress(MEMBER[1:] + part)]
    member.append(pack.flush())
    if not member[-1].endswith(LAST):
        member.append(zlib.compressobj(6, zlib.DEFLATED, GZIP).flush())
    return b"".join(member)


def write_warc(records: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write `record_id`, `url`, `payload`, `payload_digest`, `payload_bytes`, `refers_to` as records.

    Ids are strings and make URIs as they are. Rows with `refers_to` become revisit records without a
    payload, with its digest and length in their headers; the others are HTTP responses. A null url
    leaves the header out, a null payload is an empty one. The files are gzip streams of whole
    records, so any WARC reader can take them.
    """
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def member(url, record_id, refers_to, digest, size, payload) -> bytes:
        head = [
            "WARC/1.1",
            f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
            f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {when}",
            f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Payload-Length: {size}",
            "Content-Type: application/http;msgtype=response",
        ]
        if url is not None:
            head.append("WARC-Target-URI: " + re.sub(r"\s", lambda x: f"%{ord(x[0]):02X}", url))
        if refers_to is not None:
            head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
        block = HTTP_HEAD % size + (b"" if refers_to is not None else payload or b"")
        head.append(f"Content-Length: {len(block)}")
        return compress_member("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")[:-1]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(x.to_pylist() for x in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([member(*x) for x in rows], pa.binary())], ["member"])

    columns = ("url", "record_id", "refers_to", "payload_digest", "payload_bytes", "payload")
    write_frames(records.select(*columns).mapInArrow(members, "member binary"), path, LAST)


def parse_record(text: bytes) -> dict | None:
    """Fields of a decoded member, or None if it is no WARC record. A response's payload is digested anew."""
    if not text.startswith(b"WARC/"):
        return None
    head, _, rest = text.partition(b"\r\n\r\n")
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    field = {name.strip().lower(): value.strip() for name, _, value in lines}
    record = {
        "record_id": field.get("warc-record-id", "").strip("<>"),
        "record_type": field.get("warc-type"),
        "url": field.get("warc-target-uri"),
        "refers_to": field["warc-refers-to"].strip("<>") if "warc-refers-to" in field else None,
        "payload_digest": field.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "payload_bytes": int(field["warc-payload-length"]) if "warc-payload-length" in field else None,
        "payload": None,
    }
    if record["record_type"] in ("response", "resource"):
        block = rest[: int(field["content-length"])]
        payload = block.partition(b"\r\n\r\n")[2] if record["record_type"] == "response" else block
        record |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }
    return record


def split_records(frames: Iterator[tuple[tuple, bytes]]) -> Iterator[tuple[tuple, dict | bytes]]:
    """Records from what follows each MEMBER, with the range that each came from.

    The first record of a range is where a WARC header can be decoded. Later finds of MEMBER inside a
    record are put back there. What a range holds of records that began before it or go on after it
    comes as bytes, for `join_parts`.
    """
    where, unpack, text, part = None, None, b"", []
    for source, frame in frames:
        if source != where:
            if part:
                yield where, b"".join(part)
            where, unpack, part = source, None, []
        data = MEMBER + frame
        if unpack is None:
            try:
                first = zlib.decompressobj(GZIP).decompress(data, 5)
            except zlib.error:
                first = b""
            if first != b"WARC/":
                part.append(data)
                continue
            if part:
                yield where, b"".join(part)
        if unpack is None or unpack.eof:
            unpack, text, part = zlib.decompressobj(GZIP), b"", []
        part.append(data)
        text += unpack.decompress(data)
        if unpack.eof:
            part = []
            if text:
                yield where, record_of(where, text)
    if part:
        yield where, b"".join(part)


def record_of(where: tuple | str, text: bytes) -> dict:
    record = parse_record(text)
    if record is None:
        raise ValueError(f"{where}: a gzip member is no WARC record")
    return record


def join_parts(file: str, parts: list[bytes]) -> Iterator[dict]:
    """Records that were cut by the bounds of ranges, from their parts in file order."""
    data = b"".join(parts)
    while data.startswith(MEMBER):
        unpack = zlib.decompressobj(GZIP)
        text = unpack.decompress(data)
        if not unpack.eof:
            raise ValueError(f"{file}: a record is cut off")
        if text:
            yield record_of(file, text)
        data = unpack.unused_data


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under `path`, see RECORD.

    Each task scans a byte range for starts of gzip members, checks the first by decoding its header, and
    takes the records that start inside its range. The few that it can't finish, as MEMBER occurs in
    them by chance, are joined afterwards. `payload` stays null unless `with_payload`.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frames() -> Iterator[tuple[tuple, bytes]]:
            last = None
            for batch in batches:
                for file, block, frame in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    before, last = last, (file, block)
                    if block or before == last:
                        yield last, frame
                    elif frame:
                        raise ValueError(f"{file}: does not begin with a gzip member")

        held, size, parts = [], 0, 0
        for (file, block), record in split_records(frames()):
            if isinstance(record, bytes):
                parts += 1
                held.append({"file": file, "payload": record, "payload_bytes": block, "url": f"{parts:09}"})
                size += len(record)
            else:
                size += record["payload_bytes"] or 0
                held.append(record | {"file": file} | dropped)
            if len(held) == 1000 or size > 1 << 24:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    def join(group: pa.Table) -> pa.Table:
        rows = group.sort_by([("payload_bytes", "ascending"), ("url", "ascending")])
        file = rows["file"][0].as_py()
        joined = join_parts(file, rows["payload"].to_pylist())
        return pa.Table.from_pylist([x | {"file": file} | dropped for x in joined], schema)

    dropped = {} if with_payload else {"payload": None}
    texts = ("file", "record_id", "record_type", "url", "refers_to", "payload_digest")
    schema = pa.schema([*((x, pa.string()) for x in texts), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    found = write_once(read_frames(spark, path, MEMBER).mapInArrow(records, RECORD), "warc-records")
    cut = found.where("record_id is null").groupBy("file").applyInArrow(join, RECORD)
    return found.where("record_id is not null").unionAll(cut)
