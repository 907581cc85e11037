"""Remove long strings that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere.  Sorting every
suffix of the corpus would find these strings, but one sort entry per byte is many times the
corpus itself.  Instead, prefix polynomial hashes narrow the starts down in exact steps:

1. Each string of ``length`` bytes is assigned the smallest-hashed short gram within it.  The choice
   depends on the string alone, so equal strings have equal grams; neighbouring strings mostly
   share one, which leaves about one gram in 75 bytes.  Strings whose gram occurs once are unique.
2. All strings assigned to one place of a gram form its context.  Contexts that occur twice repeat
   as a whole; this settles the inside of every copied passage.
3. Where a gram has several contexts, at the edges of passages, the same is done for blocks of eight
   starts: all their strings share a middle part, and lie in one slightly longer string.
4. Only where a middle part occurs in several longer strings are strings compared singly.

Every step groups equal hashes, which Spark combines before the shuffle, so neither a common
passage nor a large group of copies meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from urbanpulse.llm.common import slices, stored
from urbanpulse.llm.hashing import BLOCK, INVERSE, mix, parts, prefixes

LENGTH, GRAM = 200, 50
STEP = 8
PLACE = np.uint64(BLOCK - 1)


def contexts(raw: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share a gram: first and last start, hashes of gram and context, gram's place."""
    found = []
    for origin in range(0, max(0, len(raw) - length + 1), BLOCK - length):
        block = raw[origin:origin + BLOCK - 1]
        if len(block) < length:
            break
        prefix = prefixes(block)
        grams = mix((prefix[gram:] - prefix[:-gram]) * INVERSE[:len(block) - gram + 1])
        # The place in the low bits makes minima unique, the leftmost first.
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, size = length - gram + 1, 1
        while size * 2 <= width:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        chosen = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.append(first[1:], len(chosen)) - 1
        at = chosen[first]
        context = mix(parts(prefix, first, last + length) ^ mix((at - first).astype(np.uint64)))
        found.append((first + origin, last + origin, grams[at], context, at + origin))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def hashes_at(raw: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for origin in range(0, len(raw), BLOCK - length):
        here = (starts >= origin) & (starts < origin + BLOCK - length)
        if here.any():
            at = starts[here] - origin
            hashes[here] = mix(parts(prefixes(raw[origin:origin + BLOCK]), at, at + length))
    return hashes


def spread(first: np.ndarray, last: np.ndarray, step: int = 1) -> np.ndarray:
    """Every ``step``-th number of the runs from ``first`` to ``last``, each number once."""
    sizes = (last - first) // step + 1
    return np.unique((np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)) * step + np.repeat(first, sizes))


def blocks(raw: np.ndarray, runs: list[dict], length: int) -> tuple[np.ndarray, ...]:
    """Blocks of starts counted from the runs' grams: first and last start, hashes of middle and whole."""
    first, last, place = (np.array([r[c] for r in runs], np.int64) for c in ("first", "last", "place"))
    ends = spread(first + (place - first) % STEP, last + (place - last) % STEP, STEP)
    middle = hashes_at(raw, ends, length - STEP + 1)
    inside = (ends >= STEP - 1) & (ends + length <= len(raw))
    # A block that the text's ends cut has no longer string and gets a number that is its own.
    whole = mix(mix(ends.astype(np.uint64) + np.uint64(1)) ^ middle ^ np.uint64(len(raw)))
    whole[inside] = hashes_at(raw, ends[inside] - STEP + 1, length + STEP - 1)
    return np.maximum(ends - STEP + 1, 0), np.minimum(ends, len(raw) - length), middle, whole, inside.astype(np.int64)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def _table(keys: list[int], found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One row per found item beside its text's key."""
    columns = [np.concatenate(x) for x in zip(*found)]
    signed = [c.view(np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(keys, np.int64), [len(f[0]) for f in found])),
                                       *map(pa.array, signed)], ["key", *names])


def _judged(around: DataFrame, label: str) -> DataFrame:
    """Which runs repeat as a ``whole``, and which are ``open``: to be looked at more closely.

    ``gram`` is what the strings of a run have in common and ``context`` all that they cover.  Of
    equal contexts one stands for all where their gram has others too.
    """
    alike = around.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("one"))
    several = alike.groupBy("gram").count().where("count > 1").select("gram", F.lit(True).alias("several"))
    whole = (F.col("n") > 1) & (F.col("inside") == 1)
    return stored(around.join(alike.join(several, "gram", "left"), ["gram", "context"]).select(
        "key", "first", "last", "place", whole.alias("whole"),
        (F.coalesce("several", F.lit(False)) & (~whole | (F.struct("key", "first") == F.col("one")))).alias("open"))
        .where("whole or open"), label)


def repeated_starts(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``key, first, last``: runs of places where a string of ``length`` bytes starts that also starts elsewhere.

    ``texts`` has ``key`` (bigint; rows that share it have the same text) and ``text`` (not null).
    """
    columns = ["first", "last", "gram", "context", "place", "inside"]
    schema = "key bigint, " + ", ".join(f"{c} bigint" for c in columns)

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            found = [contexts(_bytes(t), length, gram) for t in part.column("text").to_pylist()]
            yield _table(part.column("key").to_pylist(), [(f[0], f[2]) for f in found], ["first", "gram"])

    def surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            found = []
            for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist()):
                all_found = contexts(_bytes(text), length, gram)
                wanted = np.isin(all_found[0], places)
                found.append((*(x[wanted] for x in all_found), np.ones(wanted.sum(), np.int64)))
            yield _table(part.column("key").to_pylist(), found, columns)

    def closer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            found = [blocks(_bytes(text), runs, length)
                     for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist())]
            yield _table(part.column("key").to_pylist(), [(*f[:4], f[1], f[4]) for f in found], columns)

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            found = []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                starts = spread(*(np.array([r[c] for r in runs], np.int64) for c in ("first", "last")))
                found.append((starts, hashes_at(_bytes(text), starts, length)))
            yield _table(part.column("key").to_pylist(), found, ["first", "string"])

    def with_open(known: DataFrame, judged: DataFrame) -> DataFrame:
        runs = judged.where("open").groupBy("key").agg(F.collect_set(F.struct("first", "last", "place")).alias("runs"))
        return known.join(runs, "key")

    placed = texts.mapInArrow(grams, "key bigint, first bigint, gram bigint")
    again = placed.groupBy("gram").count().where("count > 1").select("gram")
    places = placed.join(again, "gram", "left_semi").groupBy("key").agg(F.collect_set("first").alias("places"))
    # Repeated rows count as places of their own here, so all that they hold is settled at once.
    known = stored(texts.join(places, "key"), "repeats-texts")
    passages = _judged(known.mapInArrow(surroundings, schema), "repeats-passages")
    once = known.select("key", "text").dropDuplicates(["key"])
    edges = _judged(with_open(once, passages).mapInArrow(closer, schema), "repeats-edges")
    single = stored(with_open(once, edges).mapInArrow(strings, "key bigint, first bigint, string bigint"), "repeats-strings")
    twice = single.groupBy("string").count().where("count > 1").select("string")
    return (passages.where("whole").select("key", "first", "last")
            .unionByName(edges.where("whole").select("key", "first", "last"))
            .unionByName(single.join(twice, "string", "left_semi").select("key", "first", F.col("first").alias("last"))))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, as_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the remaining bytes in order; a cut may fall within a character.  ``as_text``
    returns a string instead, without what is left of characters that were cut.  Null texts
    count as empty, strings never cross documents, and a repeated row repeats all of its strings.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            rows = []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                raw = _bytes(text)
                if not runs:
                    rows.append((len(raw), 0, 0, raw.tobytes()))
                    continue
                edges = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edges, [r["first"] for r in runs], 1)
                np.add.at(edges, [r["last"] + length for r in runs], -1)
                gone = np.cumsum(edges)[:-1] > 0
                begins = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(raw), int(gone.sum()), begins, raw[~gone].tobytes()))
            if as_text:
                rows = [(*r[:3], r[3].decode("utf-8", "ignore")) for r in rows]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    runs = (repeated_starts(texts.select("key", "text"), length, gram).groupBy("key")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(runs, "key", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if as_text else 'binary'}")
