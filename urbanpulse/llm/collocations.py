"""Phrases of two to four words that occur together more often than their parts do apart.

Phrases are counted from the shortest to the longest.  A longer one can only be frequent if both
phrases one word shorter within it are, so each count looks only at places where two frequent
phrases overlap.  Which are frequent is sent to the tasks as a bit map of a fixed size: a wrong bit
costs a count that is dropped afterwards, never a phrase.

Within a block of text, words (later the frequent phrases) are ranked by frequency, and a pair of
ranks lies in a square tile.  Tiles with many pairs are counted cell by cell in a dense array, all
others by sorting.  Only distinct pairs with their counts leave a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from urbanpulse.llm.common import slices, stored
from urbanpulse.llm.hashing import BASE, mix, span_hashes

LONGEST, LEAST, KEPT_PERCENT, TOP = 4, 30, 80, 2_000
#: Text is counted in blocks of about this many bytes.
BLOCK_BYTES = 1 << 23
#: A tile has 2^TILE_BITS ranks a side, and is counted densely from this many pairs on.
TILE_BITS, DENSE_FROM = 10, 1 << 17
#: Bits of a map of frequent phrases: 16 MB, whatever the corpus.
MAP_BITS = 27
#: Characters that end a piece of text; phrases never cross them.
STOPS = re.compile(rb"[.,;:!?\n-\r]")


@dataclass
class Words:
    """The words of a block of text: where each lies in ``raw``, its code, and if the next one follows in its piece."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    codes: np.ndarray
    followed: np.ndarray


def find_words(texts: list[bytes], langs: np.ndarray) -> Words:
    """Split lower-case ``texts``; equal words have equal codes only within a language's ``langs`` number."""
    raw = b"\n".join(texts)
    symbols = np.frombuffer(raw, np.uint8)
    kind = np.zeros(256, np.int8)
    kind[[9, 32]] = 1
    kind[[10, 11, 12, 13, *b".,;:!?"]] = 2
    kinds = kind[symbols]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], kinds > 0, [True]]).astype(np.int8)))
    starts, ends, stops = edges[::2], edges[1::2], np.flatnonzero(kinds == 2)
    first = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    text = np.searchsorted(first, starts, "right") - 1
    codes = mix(span_hashes(symbols, starts, ends) ^ langs[text])
    followed = np.append(np.searchsorted(stops, ends[:-1]) == np.searchsorted(stops, starts[1:]), False)[:len(starts)]
    return Words(raw, starts, ends, text, codes, followed)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    """Languages and words of the texts in ``batches`` (``text, lang``); long texts are split where pieces end."""
    texts, langs, size = [], [], 0

    def out() -> tuple[list[str], Words]:
        names = sorted(set(langs))
        number = {name: mix(span_hashes(raw := np.frombuffer(name.encode() + b"\n", np.uint8), np.array([0]), np.array([len(raw)])))[0]
                  for name in names}
        return langs, find_words(texts, np.array([number[name] for name in langs], np.uint64))

    for part in slices(batches):
        for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
            raw, at = (text or "").encode().lower(), 0
            while at < len(raw):
                stop = STOPS.search(raw, at + BLOCK_BYTES)
                end = stop.end() if stop else len(raw)
                texts.append(raw[at:end])
                langs.append(lang)
                size += end - at
                at = end
                if size >= BLOCK_BYTES:
                    yield out()
                    texts, langs, size = [], [], 0
    if texts:
        yield out()


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and how often each occurs."""
    if not len(left):
        return left, right, left
    side = (int(max(left.max(), right.max())) >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * side + (right >> TILE_BITS)
    sizes, found = np.bincount(tile), []
    inner = (1 << TILE_BITS) - 1
    for number in np.flatnonzero(sizes >= DENSE_FROM):
        here = tile == number
        cells = np.bincount((left[here] & inner) << TILE_BITS | (right[here] & inner))
        used = np.flatnonzero(cells)
        found.append(((number // side << TILE_BITS) + (used >> TILE_BITS), (number % side << TILE_BITS) + (used & inner), cells[used]))
    sparse = sizes[tile] < DENSE_FROM
    pairs, n = np.unique(left[sparse] << 32 | right[sparse], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
    return tuple(np.concatenate(x) for x in zip(*found))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes of phrases from those of their first and last parts, one word shorter."""
    return mix(left * np.uint64(BASE) + right)


def _marked(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each code whether its bit is set."""
    place = codes >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_map(frequent: DataFrame) -> np.ndarray:
    """A bit map of the ``code`` column, put together by Spark; at most 2^21 numbers of 64 bits reach the driver."""
    place = F.shiftrightunsigned("code", 64 - MAP_BITS)
    rows = (frequent.select(F.shiftrightunsigned(place, 6).alias("slot"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, code, n`` for every word of ``texts`` (``text, lang``); rows without a word have the language's sum."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words in _blocks(batches):
            codes, first, n = np.unique(words.codes, return_index=True, return_counts=True)
            names = {lang: i for i, lang in enumerate(sorted(set(langs)))}
            totals = np.bincount(np.array([names[lang] for lang in langs])[words.text], minlength=len(names))
            texts = [words.raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in words.text[first].tolist()] + list(names), pa.string()),
                 pa.array(texts + [None] * len(names), pa.string()),
                 pa.array(np.append(codes, np.zeros(len(names), np.uint64)).view(np.int64)), pa.array(np.append(n, totals))],
                ["lang", "word", "code", "n"])

    counted = texts.mapInArrow(run, "lang string, word string, code bigint, n bigint")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, maps: list[np.ndarray], least: int) -> DataFrame:
    """``left, right, code, a``: phrases one word longer than those in the last of ``maps``, and how often each occurs.

    ``left`` and ``right`` are the codes of the phrase without its last and without its first word.
    """
    sent = texts.sparkSession.sparkContext.broadcast(maps)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _blocks(batches):
            codes, good = words.codes, _marked(words.codes, sent.value[0])
            overlapping = good[:-1] & good[1:] & words.followed[:-1]
            for bits in sent.value[1:]:
                codes = joined(codes[:-1], codes[1:])
                good = overlapping & _marked(codes, bits)
                overlapping = good[:-1] & good[1:]
            at = np.flatnonzero(overlapping)
            both = np.concatenate([codes[at], codes[at + 1]])
            distinct, place, n = np.unique(both, return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            left, right, n = count_pairs(rank[place[:len(at)]], rank[place[len(at):]])
            by_rank = distinct[order].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(by_rank[left]), pa.array(by_rank[right]), pa.array(n, pa.int64())],
                                             ["left", "right", "a"])

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            codes = joined(*(part.column(c).to_numpy().view(np.uint64) for c in ("left", "right")))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codes.view(np.int64))], ["left", "right", "a", "code"])

    counted = (texts.mapInArrow(run, "left bigint, right bigint, a bigint").groupBy("left", "right")
               .agg(F.sum("a").alias("a")).where(F.col("a") >= least))
    return counted.mapInArrow(coded, "left bigint, right bigint, a bigint, code bigint")


def _with_parts(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with their words' codes and the counts of all that begins (``heads``) and ends (``tails``) them."""
    first = shorter.select(F.col("code").alias("left"), "lang", "words", "heads")
    last = shorter.select(F.col("code").alias("right"), F.element_at("words", -1).alias("word"), "tails")
    itself = F.array("a")
    return phrases.join(first, "left").join(last, "right").select(
        "code", "left", "right", "lang", "a", F.concat("words", F.array("word")).alias("words"),
        F.concat("heads", itself).alias("heads"), F.concat("tails", itself).alias("tails"))


def weakest_cut(a: str = "a") -> str:
    """SQL for the cut of a phrase with the lowest score, ``score, k, l, r``; the product may pass 64 bits."""
    return f"""array_min(transform(sequence(1, size(words) - 1), k -> struct(
        cast({a} as decimal(20, 0)) * 2000000 div cast(heads[k - 1] + tails[size(words) - k - 1] as decimal(20, 0)) as score,
        k as k, heads[k - 1] as l, tails[size(words) - k - 1] as r)))"""


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, longest: int = LONGEST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language in ``docs`` (``text, lang``).

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs;
    A to Z count as lower case.  A phrase needs ``least`` occurrences, overlapping ones included.  Its
    score is 2,000,000 times its count ``a`` over the summed counts ``l`` and ``r`` of the parts before and
    behind a cut, rounded down, at the cut where that is least.  Phrases go if one longer by some words has
    at least 80 % of their occurrences.  ``n`` counts all words of the language.

    Null texts count as empty, a null language as ``und``; repeated rows count each; other columns are ignored.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = stored(count_words(texts).where((F.col("n") >= least) | F.col("word").isNull()), "collocations-words")
    words = counted.where("word is not null")
    known = [words.select("code", "lang", F.array("code").alias("words"), F.array("n").alias("heads"), F.array("n").alias("tails"))]
    maps = [bit_map(words)]
    for size in range(2, longest + 1):
        phrases = stored(count_phrases(texts, maps, least), f"collocations-{size}")
        known.append(stored(_with_parts(phrases, known[-1]), f"collocations-{size}-parts"))
        if size < longest:
            maps.append(bit_map(phrases))

    kept = []
    for phrases, longer in zip(known[1:], [*known[2:], None]):
        if longer is not None:
            # What a much longer phrase covers is covered by one that is a word longer, too.
            covered = (longer.select(F.explode(F.array("left", "right")).alias("code"), F.col("a").alias("longer"))
                       .groupBy("code").agg(F.max("longer").alias("longer")))
            phrases = phrases.join(covered, "code", "left").where(
                f"longer is null or 100 * longer < {KEPT_PERCENT} * a").drop("longer")
        kept.append(phrases.select("lang", "a", "words", F.expr(weakest_cut()).alias("cut")))
    every = kept[0]
    for phrases in kept[1:]:
        every = every.unionByName(phrases)

    best = [F.desc("cut.score"), F.desc("a")]
    by_lang = Window.partitionBy("lang")
    # Ties at the end stay until their texts are known.
    leading = stored(every.withColumn("place", F.rank().over(by_lang.orderBy(*best))).where(F.col("place") <= top), "collocations-leading")
    spelt = (leading.select("lang", "a", "cut", "words", F.posexplode("words").alias("at", "code"))
             .join(words.select("code", "word"), "code").groupBy("lang", "a", "cut", "words")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
                  .alias("phrase")))
    totals = counted.where("word is null").select("lang", "n")
    return (spelt.withColumn("rank", F.row_number().over(by_lang.orderBy(*best, "phrase")).cast("bigint"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
