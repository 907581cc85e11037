"""How much a document looks like a target corpus rather than the corpus at large.

Two bigram models share vocabulary, order and smoothing: one counts the target documents, the
other all documents.  A document's score is the mean difference of its words' losses under both;
the lower it is, the more the document resembles the target.

Every word and pair counts, however rare.  Documents are dealt to chunks, and each chunk sends its
distinct words and pairs with their counts to buckets, by ranges of their hashes.  A bucket adds up
what all chunks sent and answers each in the order in which it asked.  So the counts move once
there and once back, packed, and no table of them has to fit anywhere.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from urbanpulse.llm.common import slices, stored
from urbanpulse.llm.hashing import BASE, mix, word_hashes

PAIR_WEIGHT = 0.7
#: Bytes of text in a chunk, and bytes of text whose words and pairs share a bucket, about.
CHUNK_BYTES, BUCKET_BYTES = 1 << 24, 1 << 24
#: Rows in a chunk at most: the bits that Spark's bitmaps have.
CHUNK_ROWS = 1 << 15


def _codes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words (even) and of its pairs of neighbouring words (odd), in order."""
    words = word_hashes(" ".join((text or "").lower().split()))
    pairs = mix(words[:-1] * np.uint64(BASE) + words[1:])
    return words & ~np.uint64(1), pairs | np.uint64(1)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers in compressed form: all lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(raw: bytes) -> np.ndarray:
    n = int.from_bytes(raw[:8], "little")
    planes = np.frombuffer(pa.decompress(raw[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _chunked(docs: DataFrame) -> DataFrame:
    """``chunk, size, ids, texts``: rows of ``docs`` (``doc_id, text``) packed together, many to a chunk."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n = [], 0, 0

        def out() -> pa.RecordBatch:
            target = io.BytesIO()
            with pa.ipc.new_stream(target, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in held:
                    stream.write_batch(part)
            ids = pa.concat_arrays([part.column("doc_id") for part in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), pa.array([size]),
                 pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids), pa.array([target.getvalue()], pa.binary())],
                ["chunk", "size", "ids", "texts"])

        for part in slices(batches, 64):
            if held and (size > CHUNK_BYTES or n + len(part) > CHUNK_ROWS):
                yield out()
                held, size, n = [], 0, 0
            held.append(part)
            size += part.column("text").nbytes
            n += len(part)
        if held:
            yield out()

    # Chunk numbers are random, so they are written before anything refers to them.
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        deal, f"chunk bigint, size bigint, ids array<{kind}>, texts binary"), "bigram-chunks")


def _marked(chunks: DataFrame, target: DataFrame) -> DataFrame:
    """``chunk, texts, aimed``: ``aimed`` has a bit for each of the chunk's rows, set for target documents.

    Only ids are matched with ids; a bit per document is little enough to bring to the texts.
    """
    rows = chunks.select("chunk", F.posexplode("ids").alias("place", "doc_id"))
    aimed = rows.join(target.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("chunk").agg(
        F.bitmap_construct_agg(F.col("place").cast("bigint")).alias("aimed"))
    return chunks.select("chunk", "texts").join(stored(aimed, "bigram-targets"), "chunk", "left")


def _read(texts: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A chunk's rows, the codes of all their words and pairs, and how many codes each row has."""
    rows = pa.ipc.open_stream(texts).read_all()
    codes = [np.concatenate(_codes(text.as_py())) for text in rows.column("text")]
    return rows, np.concatenate(codes), np.array([len(c) for c in codes])


def _edges(codes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each bucket's part of ascending codes starts, and where the last ends."""
    limits = np.array([(b << 64) // n_buckets for b in range(n_buckets)], np.uint64)
    return np.append(np.searchsorted(codes, limits), len(codes))


def score(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference`` for every row of ``docs`` (``doc_id, text``).

    ``target`` has the ``doc_id`` of the target documents among them.  Losses are means per word in
    nats.  Texts without words, null ones too, have null losses.  Repeated rows count and are scored
    each; without target documents both models still give finite losses.
    """
    chunks = _chunked(docs)
    n_buckets = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts, bits in (row for b in batches for row in zip(*(b.column(c) for c in ("chunk", "texts", "aimed")))):
            _, codes, sizes = _read(texts.as_py())
            bits = np.frombuffer(bits.as_py() or bytes(CHUNK_ROWS // 8), np.uint8)
            aimed = np.repeat(np.unpackbits(bits, count=len(sizes), bitorder="little").astype(bool), sizes)
            codes, place, n = np.unique(codes, return_inverse=True, return_counts=True)
            of_target = np.bincount(place[aimed], minlength=len(codes))
            edges = _edges(codes, n_buckets)
            for bucket in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[bucket], edges[bucket + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.as_py()]), pa.array([bucket]), pa.array([packed(np.diff(codes[part], prepend=np.uint64(0)))]),
                     pa.array([packed(of_target[part])]), pa.array([packed(n[part])])],
                    ["chunk", "bucket", "codes", "target", "background"])

    def add_up(asked: pa.Table) -> pa.Table:
        codes = [np.cumsum(unpacked(c.as_py()), dtype=np.uint64) for c in asked.column("codes")]
        edges = np.cumsum([0, *map(len, codes)])
        distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
        words, found, sums = distinct & np.uint64(1) == 0, [], []
        for side in ("target", "background"):
            counts = np.concatenate([unpacked(n.as_py()) for n in asked.column(side)]).astype(np.float64)
            totals = np.bincount(place, counts).astype(np.int64)  # exact up to 2^53
            sums.append(int(totals[words].sum()))
            found.append([packed(totals[place[a:b]]) for a, b in zip(edges, edges[1:])])
        # The row without a chunk has the sums of this bucket's words.
        return pa.table({"chunk": pa.array([*asked.column("chunk").to_pylist(), None], pa.int64()),
                         "bucket": pa.array([asked.column("bucket")[0].as_py()] * (len(asked) + 1), pa.int64()),
                         "target": pa.array([*found[0], None], pa.binary()), "background": pa.array([*found[1], None], pa.binary()),
                         "sums": pa.array([None] * len(asked) + [[*sums, int(words.sum())]], pa.list_(pa.int64()))})

    answers = stored(_marked(chunks, target).mapInArrow(
        ask, "chunk bigint, bucket bigint, codes binary, target binary, background binary").groupBy("bucket").applyInArrow(
        add_up, "chunk bigint, bucket bigint, target binary, background binary, sums array<bigint>"), "bigram-counts")
    sums = answers.where("chunk is null").agg(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(3)]).first()
    n_words, width = np.array(sums[:2]), sums[2] + 1

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        rows, codes, sizes = _read(texts.column("texts")[0].as_py())
        place = np.unique(codes, return_inverse=True)[1]
        known = known.sort_by("bucket")
        counts = np.stack([np.concatenate([np.zeros(0, np.uint64), *(unpacked(n.as_py()) for n in known.column(side))])
                           for side in ("target", "background")], axis=1).astype(np.int64)
        lengths, losses, at = (sizes + 1) // 2, np.zeros((len(rows), 2)), 0
        for i, (size, length) in enumerate(zip(sizes.tolist(), lengths.tolist())):
            found = counts[place[at:at + size]]
            at += size
            single, pairs = found[:length], found[length:]
            likely = (single + 1) / (n_words + width)
            likely[1:] = PAIR_WEIGHT * (pairs / np.maximum(single[:-1], 1)) + (1 - PAIR_WEIGHT) * likely[1:]
            losses[i] = -np.log(likely).sum(axis=0) / max(length, 1)
        none = lengths == 0
        return pa.table([rows.column("doc_id"), pa.array(lengths), pa.array(losses[:, 0], mask=none),
                         pa.array(losses[:, 1], mask=none), pa.array(losses[:, 0] - losses[:, 1], mask=none)],
                        ["doc_id", "n_words", "target_loss", "background_loss", "difference"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chunks.select("chunk", "texts").groupBy("chunk").cogroup(
        answers.where("chunk is not null").select("chunk", "bucket", "target", "background").groupBy("chunk")).applyInArrow(
        run, f"doc_id {kind}, n_words bigint, target_loss double, background_loss double, difference double")
