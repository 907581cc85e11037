"""Web archives: write records, normalise monolithic gzip files, read records back.

Some crawlers compress a whole WARC file as one gzip stream, which can only be read from its
start.  :func:`normalise` inflates such a stream once, in pieces, and rewrites every record as a
gzip member of its own beside a sidecar index of offsets; readers can then fetch any record.

Files are opened through ``pyarrow.fs``, so archives live on any file system it knows.  Every
task attempt writes files under fresh names and reports them in its result rows: a repeated
attempt leaves at most an unlisted file, never a half-written archive that a reader would see.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from urbanpulse.llm.common import open_folder, slices, stored

ARCHIVES = "archive string, n_records bigint"
NORMALISED = "archive string, index string, n_records bigint, error string"
RECORDS = ("record_id string, target_uri string, record_type string, refers_to string, "
           "payload_digest string, payload_bytes bigint, payload binary")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the record with the largest ``rank`` among those with an equal payload.

    ``records`` has ``record_id``, ``rank``, ``target_uri`` and ``payload`` (text; null counts as
    empty).  The referred record itself, and any that shares its rank, gets null.  Rows without a
    rank refer to a ranked one if there is any.  Copies are counted before the shuffle, and the
    join on the digest is one whose large keys Spark splits.
    """
    rows = records.select("record_id", "rank", "target_uri",
                          F.coalesce("payload", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    first = (rows.groupBy("digest").agg(F.max("rank").alias("top"), F.count("*").alias("n"),
                                        F.max_by("record_id", "rank").alias("top_id"))
             .where("n > 1 and top is not null").drop("n"))
    is_copy = F.col("top").isNotNull() & ~F.col("rank").eqNullSafe(F.col("top"))
    return (rows.join(first, "digest", "left")
            .select("record_id", "target_uri", "payload",
                    F.when(is_copy, F.col("top_id")).alias("refers_to")))


def _clean(value: str | None) -> str:
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value or "")


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None,
            date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP head alone."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = head if refers_to else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_clean(uri)}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + body + b"\r\n\r\n"


def write_monolithic(records: DataFrame, folder: str, max_bytes: int = 256 << 20) -> DataFrame:
    """Write records as WARC files that are one gzip stream each; returns a row per archive.

    ``records`` is what :func:`mark_revisits` returns.  A task begins a new archive after
    ``max_bytes`` of records, so no archive grows with the data.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, counts, out, packer, size = [], [], None, None, 0
        for part in slices(batches):
            for row in part.to_pylist():
                if out is None:
                    uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(open_folder(uri)[1], compression=None)
                    packer, size = zlib.compressobj(1, wbits=31), 0
                    names.append(uri)
                    counts.append(0)
                record = _record(row["record_id"], row["target_uri"], row["payload"].encode(),
                                 row["refers_to"], date)
                out.write(packer.compress(record))
                counts[-1] += 1
                size += len(record)
                if size >= max_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array(names, pa.string()),
                                          "n_records": pa.array(counts, pa.int64())})

    parent, path = open_folder(folder)
    parent.create_dir(path, recursive=True)
    return stored(records.mapInArrow(write, ARCHIVES), "warc-archives")


def _head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header block and its fields by lower-case name; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    block, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the stream ends within a record's header")
        block.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join([*block, line]), fields


def rewrite_members(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str, str]]:
    """Copy each record of a gzip stream into a member of its own; yields its index entry.

    An entry is offset, length, type and id.  The stream is inflated once and a record's content
    passes in pieces, so memory does not depend on the size of records or archives.
    """
    stream, offset = gzip.GzipFile(fileobj=source), 0
    while (head := _head(stream)) is not None:
        block, fields = head
        packer = zlib.compressobj(6, wbits=31)
        length = target.write(packer.compress(block))
        left = int(fields["content-length"])
        while left:
            piece = stream.read(min(left, PIECE))
            if not piece:
                raise EOFError("the stream ends within a record")
            left -= len(piece)
            length += target.write(packer.compress(piece))
        length += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield offset, length, fields.get("warc-type", ""), fields.get("warc-record-id", "").strip("<>")
        offset += length


class _Counted:
    """A writer that returns how many bytes it took."""

    def __init__(self, out):
        self.out = out

    def write(self, data: bytes) -> int:
        self.out.write(data)
        return len(data)


def rewrite_archive(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> tuple[int, str | None]:
    """Rewrite one archive and its index; returns the number of records and what is wrong with the stream.

    Only damage to the stream itself is reported.  Faults of the storage are raised, so that the task
    fails and runs again.
    """
    n = 0
    try:
        for entry in rewrite_members(source, _Counted(target)):
            index.write(("\t".join(map(str, entry)) + "\n").encode())
            n += 1
    except (EOFError, ValueError, KeyError, gzip.BadGzipFile, zlib.error) as fault:
        return n, f"{type(fault).__name__}: {fault}"
    return n, None


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives so that every record is a member of its own, with a sidecar index.

    ``archives`` has a column ``archive`` of URIs.  Returns a row per archive: the new file, its
    index (lines of offset, length, type and record id, separated by tabs), the number of records
    and an error.  A damaged or cut archive keeps all records before the damage and says in
    ``error`` what was wrong; null names are left out.
    """
    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for part in slices(batches):
            for uri in part.column("archive").to_pylist():
                name = f"{folder}/{uuid.uuid4().hex}"
                origin, path = open_folder(uri)
                with (origin.open_input_stream(path, compression=None) as source,
                      files.open_output_stream(open_folder(f"{name}.warc.gz")[1], compression=None) as target,
                      files.open_output_stream(open_folder(f"{name}.idx")[1], compression=None) as index):
                    n, error = rewrite_archive(source, target, index)
                yield pa.RecordBatch.from_pylist(
                    [{"archive": f"{name}.warc.gz", "index": f"{name}.idx", "n_records": n, "error": error}],
                    pa.schema([("archive", pa.string()), ("index", pa.string()),
                               ("n_records", pa.int64()), ("error", pa.string())]))

    parent, path = open_folder(folder)
    parent.create_dir(path, recursive=True)
    named = archives.where("archive is not null").select("archive")
    return stored(named.repartition(max(1, named.count())).mapInArrow(rewrite, NORMALISED),
                  "warc-normalised")


def require_whole(normalised: DataFrame, archives: DataFrame) -> DataFrame:
    """``normalised``, if it has every record of ``archives`` (``n_records``); raises ValueError otherwise."""
    damaged = normalised.where("error is not null").first()
    if damaged:
        raise ValueError(f"damaged archive, rewritten as {damaged['archive']}: {damaged['error']}")
    found, written = (df.agg(F.sum("n_records")).first()[0] or 0 for df in (normalised, archives))
    if found != written:
        raise ValueError(f"the archives have {written} records, but {found} were read")
    return normalised


def _parsed(member: bytes) -> dict:
    import io

    stream = io.BytesIO(gzip.decompress(member))
    _, fields = _head(stream)
    body = stream.read(int(fields["content-length"]))
    http, _, payload = body.partition(b"\r\n\r\n")
    sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    revisit = fields["warc-type"] == "revisit"
    return {"record_id": fields["warc-record-id"].strip("<>"), "target_uri": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": (fields["warc-payload-digest"].partition(":")[2] if revisit
                               else payload_digest(payload)),
            "payload_bytes": sizes[0] if revisit and sizes else len(payload), "payload": payload}


def read_records(normalised: DataFrame) -> DataFrame:
    """Every record of normalised archives, fetched member by member at its indexed offset.

    A response's digest and size are taken from the payload itself; a revisit's from its headers,
    which describe the payload of the record it refers to.
    """
    schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for row in part.to_pylist():
                files, path = open_folder(row["archive"])
                found, size = [], 0
                with (files.open_input_file(path) as archive,
                      files.open_input_stream(open_folder(row["index"])[1], compression=None) as index):
                    import io

                    for line in io.BufferedReader(index):
                        offset, length = map(int, line.split(b"\t")[:2])
                        found.append(_parsed(archive.read_at(length, offset)))
                        size += found[-1]["payload_bytes"]
                        if len(found) >= 1000 or size >= 16 * PIECE:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    rows = normalised.select("archive", "index")
    return rows.repartition(max(1, rows.count())).mapInArrow(read, RECORDS)
