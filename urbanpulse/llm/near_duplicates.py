"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

A shingle that occurs w times in a text has weight w.  Signatures are drawn as BagMinHash does:
every shingle owns Poisson processes over its possible weights, in blocks that double in width,
and each point falls on one component of the signature.  A component keeps the earliest point that
lies below the shingle's weight in this text, so two texts agree on a component with a probability
of their similarity.  Points are drawn up to a time that depends on the text's length, which makes
a signature cost little more than reading the shingles.

Texts that agree on a band of components are candidates.  Within each band's group all texts are
tested against one leader, by the exact overlap of their multisets, which ties most groups of copies
into one class.  Where a large group still holds several, all its texts are tested against the
group's core: the shingles that most of a few members share.  Copies with separate edits are closer
to it than to each other, so one test finds the class that many pairs would.  Every other pair of
candidates of different classes is compared too: in small groups text by text, in large ones block
by block, where counts of shingles in a few bins bound the similarity and only pairs that may be
alike are tested in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from urbanpulse.llm.common import slices, stored
from urbanpulse.llm.components import components
from urbanpulse.llm.hashing import mix, word_hashes

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 24, 6
SIZE = BANDS * ROWS
#: Members that a core is drawn from; smaller groups have none.
CORE_MEMBERS = 9
#: Texts of a large group that are compared in one block, and bins that bound their similarity.
BLOCK, BINS = 1024, 512


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct shingles and how often each occurs; a shorter text is one shingle."""
    words = word_hashes((text or "").lower())
    width = min(WORDS, len(words))
    if not width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n, total = len(words) - width + 1, np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return np.unique(mix(total), return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 0 if both are empty."""
    shared, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both) / max(1, a[1].sum() + b[1].sum() - both)


def core(bags: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that more than half of ``bags`` hold, as often as more than half hold them."""
    items, weights = (np.concatenate([b[i] for b in bags]) for i in (0, 1))
    order = np.lexsort((-weights, items))
    found, first, n = np.unique(items[order], return_index=True, return_counts=True)
    needed = len(bags) // 2
    common = n > needed
    return found[common], weights[order][first[common] + needed]


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row of ``SIZE`` 32-bit values for each bag; rows of empty bags mean nothing."""
    totals = np.array([n.sum() for _, n in bags], np.float64)
    doc = np.repeat(np.arange(len(bags)), [len(u) for u, _ in bags])
    item, weight = (np.concatenate([b[i] for b in bags]) for i in (0, 1))
    # Weights 1, 2, 3-4, 5-8, ... are blocks with processes of their own.
    blocks = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    doc, item, weight = (np.repeat(x, blocks) for x in (doc, item, weight))
    width = np.where(block == 0, 1, 1 << np.maximum(block - 1, 0))
    below = np.where(block == 0, 0, width)
    seed = mix(item + block.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))

    found = np.full(len(bags) * SIZE, np.iinfo(np.uint64).max, np.uint64)
    # By this time every component has a point, but for one text in e^4 or fewer, which go on.
    until = SIZE * (np.log(SIZE) + 4) / np.maximum(totals, 1)
    time, turn = np.zeros(len(doc)), 0
    late: list[tuple[np.ndarray, ...]] = []
    while len(doc) or late:
        if not len(doc):
            missing = (found.reshape(-1, SIZE) == np.iinfo(np.uint64).max).any(axis=1) & (totals > 0)
            until = np.where(missing, until * 2, 0)
            doc, weight, width, below, seed, time, turns = (np.concatenate(x) for x in zip(*late))
            late, keep = [], missing[doc]
            doc, weight, width, below, seed, time, turns = (x[keep] for x in (doc, weight, width, below, seed, time, turns))
            # The point that came too late is looked at again.
            due, point = time < until[doc], mix(seed + turns.astype(np.uint64))
        else:
            turns = np.full(len(doc), turn) if turn == 0 else turns + 1
            point = mix(seed + turns.astype(np.uint64))
            time = time - np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
            due = time < until[doc]
        turn = 1
        rest = ~due
        if rest.any():
            late.append(tuple(x[rest] for x in (doc, weight, width, below, seed, time, turns)))
        doc, weight, width, below, seed, time, turns, point = (
            x[due] for x in (doc, weight, width, below, seed, time, turns, point))
        draw = mix(point ^ np.uint64(0x9FB21C651E98DF25))
        component = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(SIZE)
        level = below + 1 + ((draw >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64)
        valid = level <= weight
        # The earlier point has the smaller number; its lower half tells which point it is.
        key = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (point & np.uint64(0xFFFFFFFF))
        np.minimum.at(found, (doc * SIZE + component.astype(np.int64))[valid], key[valid])
    return (found & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, SIZE)


def band_keys(signed: np.ndarray) -> np.ndarray:
    """For each signature a 64-bit key of every band."""
    rows = signed.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for k in range(ROWS):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + rows[:, :, k])
    return key.view(np.int64)


def _banded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 256):
        bags = [bag(t) for t in part.column("text").to_pylist()]
        keys = band_keys(signatures(bags)).tolist()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("same"),
             pa.array([k if len(b[0]) else [] for k, b in zip(keys, bags)], pa.list_(pa.int64()))],
            ["doc_id", "same", "bands"])


def _tested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    recent = lru_cache(maxsize=512)(bag)  # a leader's text comes in many pairs
    for part in slices(batches):
        texts = (part.column(c).to_pylist() for c in ("text_a", "text_b"))
        alike = pa.array([overlap(recent(a), recent(b)) for a, b in zip(*texts)], pa.float64())
        yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), alike], ["a", "b", "similarity"])


def _cores(texts: pa.Table) -> pa.Table:
    hashes, weights = core([bag(t) for t in texts.column("text").to_pylist()])
    return pa.table({"core": texts.column("core")[:1], "hashes": pa.array([hashes.tobytes()], pa.binary()),
                     "weights": pa.array([weights.tobytes()], pa.binary())})


def _tested_on_core(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = zip(*(part.column(c).to_pylist() for c in ("text", "hashes", "weights")))
        alike = [overlap(bag(t), (np.frombuffer(h, np.uint64), np.frombuffer(w, np.int64))) for t, h, w in rows]
        yield pa.RecordBatch.from_arrays([part.column("core"), part.column("id"), pa.array(alike, pa.float64())],
                                         ["core", "id", "similarity"])


def _alike_across(both: pa.Table, similarity: float) -> pa.Table:
    """Links (``a, b``) that tie all classes of the ``left`` rows and of the others which have texts alike."""
    (ids, roots, bags), (others, other_roots, other_bags) = (
        (t.column("id").to_pylist(), t.column("root").to_pylist(), [bag(x) for x in t.column("text").to_pylist()])
        for t in (both.filter(both.column("left")), both.filter(pc.invert(both.column("left")))))
    binned, other_binned = (
        np.array([np.bincount((h % np.uint64(BINS)).astype(np.int64), n, BINS) for h, n in b], np.int32).reshape(-1, BINS)
        for b in (bags, other_bags))
    totals, links, parent = other_binned.sum(axis=1), [], {}

    def top(root):
        while root in parent:
            root = parent[root]
        return root

    for i, counts in enumerate(binned):
        # Texts share at most the smaller count of each bin.
        most = np.minimum(counts, other_binned).sum(axis=1)
        most = most / np.maximum(1, counts.sum() + totals - most)
        near = np.flatnonzero(most >= similarity)
        for j in near[np.argsort(-most[near])].tolist():
            a, b = top(roots[i]), top(other_roots[j])
            if a != b and overlap(bags[i], other_bags[j]) >= similarity:
                parent[a] = b
                links.append((ids[i], others[j]))
    return pa.table({"a": pa.array([a for a, _ in links], both.schema.field("id").type),
                     "b": pa.array([b for _, b in links], both.schema.field("id").type)})


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is in ``ids``, and about one in nine of the others.

    Ids set bits of bitmaps, eight times as many as there are ids.  These are small enough to bring to
    the rows, so that an exact join after it moves few rows in vain.
    """
    bits, size = 8 * ids.count() + 1, 1 << 15
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    maps = stored(ids.groupBy(F.floor(bit / size).alias("_map")).agg(F.bitmap_construct_agg(bit % size).alias("_bits")),
                  "duplicates-bitmaps")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (rows.withColumn("_map", F.floor(bit / size)).withColumn("_bit", bit % size).join(maps, "_map")
            .where(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0).select(*rows.columns))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``); a class is named by its smallest id.

    Classes are the connected components of links between texts that are at least ``similarity``
    alike, or each as much like what most of their large group of candidates shares.  Equal texts, empty ones included, are always one class; null counts as empty.  Rows
    without an id have no class.  Repeated rows are returned each; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    banded = stored(texts.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("same"))
                    .mapInArrow(_banded, f"doc_id {kind}, same string, bands array<bigint>"), "duplicates-bands")
    # Copies of one text are told by its smallest id from here on.
    firsts = stored(banded.groupBy("same").agg(F.min("doc_id").alias("id")).where("id is not null"), "duplicates-firsts")
    rows = (banded.join(firsts.select(F.col("id").alias("doc_id"), "same"), ["doc_id", "same"], "left_semi")
            .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    groups = stored(rows.join(shared, "band").withColumn("root", F.col("id")), "duplicates-groups")
    wanted = stored(groups.select(F.col("id").alias("doc_id")).distinct(), "duplicates-wanted")
    near = stored(likely_among(texts, wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "duplicates-texts")

    def links(pairs: DataFrame) -> DataFrame:
        """Those pairs (``id, b``) whose texts are alike."""
        # Pairs are small but slow to test, so they keep the full number of partitions.
        once = (pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
                .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b").distinct()
                .sortWithinPartitions("a"))
        full = (once.join(near.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(near.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
        tested = full.mapInArrow(_tested, f"a {kind}, b {kind}, similarity double")
        return stored(tested.where(F.col("similarity") >= similarity).select("a", "b"), "duplicates-links")

    def merged(new: DataFrame, roots: DataFrame | None) -> DataFrame | None:
        """``roots`` after the links in ``new``."""
        if new.isEmpty():
            return roots
        return components(new if roots is None else new.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))

    def rooted(groups: DataFrame, roots: DataFrame | None) -> DataFrame:
        if roots is None:
            return groups
        return groups.drop("root").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))

    def undecided(groups: DataFrame) -> DataFrame:
        """The groups that hold several classes."""
        several = (groups.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low <> high").select("band"))
        return groups.join(several, "band", "left_semi")

    def core_links(groups: DataFrame) -> DataFrame:
        """Links between texts (``a, b``) of one group that are alike to its core."""
        nth = F.row_number().over(Window.partitionBy("band").orderBy(place, "id"))
        drawn = (groups.select("band", "id", nth.alias("nth")).where(F.col("nth") <= CORE_MEMBERS)
                 .groupBy("band").agg(F.sort_array(F.collect_list("id")).alias("members")))
        # The groups of a cluster mostly draw the same members, and so have one core.
        named = stored(drawn.select("band", "members", F.md5(F.to_json(F.struct("members")).cast("binary")).alias("core")),
                       "duplicates-drawn")
        text = near.select(F.col("doc_id").alias("id"), "text")
        cores = (named.dropDuplicates(["core"]).select("core", F.explode("members").alias("id")).join(text, "id")
                 .groupBy("core").applyInArrow(_cores, "core string, hashes binary, weights binary"))
        wanted = groups.join(named.select("band", "core"), "band").select("core", "id").distinct()
        tested = wanted.join(text, "id").join(cores, "core").mapInArrow(_tested_on_core, f"core string, id {kind}, similarity double")
        alike = stored(tested.where(F.col("similarity") >= similarity).select("core", "id"), "duplicates-core")
        return alike.join(alike.groupBy("core").agg(F.min("id").alias("b")), "core").where("id <> b").select(
            F.col("id").alias("a"), "b").distinct()

    def across(left: DataFrame, right: DataFrame) -> DataFrame:
        """Links between alike texts of different classes in ``left`` and ``right`` (``key, id, root``) with one key."""
        sizes = [side.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias(n)) for side, n in ((left, "rows"), (right, "columns"))]
        text = near.select(F.col("doc_id").alias("id"), "text")

        def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
            full = side.join(sizes[0], "key").join(sizes[1], "key").join(text, "id")
            return full.select("key", "id", "root", "text", F.lit(own == "rows").alias("left"), F.pmod(F.xxhash64("id"), own).alias(own),
                               F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other))

        blocks = dealt(left, "rows", "columns").unionByName(dealt(right, "columns", "rows"))
        found = blocks.groupBy("key", "rows", "columns").applyInArrow(
            lambda texts: _alike_across(texts, similarity), f"a {kind}, b {kind}")
        return stored(found, "duplicates-links")

    # The groups of a cluster share their first leader, which keeps distinct pairs few.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 31)) / (1 << 31)
    leader = F.struct(place.alias("place"), "id")

    first = groups.groupBy("band").agg(F.min(leader)["id"].alias("b"))
    roots = merged(links(groups.join(first, "band").where("id <> b")), None)
    groups = stored(undecided(rooted(groups, roots)), "duplicates-groups")
    large, small = groups.where(F.col("n") > CORE_MEMBERS), groups.where(F.col("n") <= CORE_MEMBERS)
    if not large.isEmpty():
        roots = merged(core_links(large), roots)
        # The commonest class of a group is compared once with all texts that share a group with it.
        large = stored(undecided(rooted(large, roots)), "duplicates-groups")
        main = large.groupBy("band", "root").agg(F.count("*").alias("size")).groupBy("band").agg(
            F.max_by("root", F.struct("size", "root")).alias("main"))
        rest = stored(large.drop("n").join(main, "band").where("root <> main"), "duplicates-rest")
        roots = merged(across(rest.select(F.col("main").alias("key"), "id", "root").distinct(),
                              large.join(main.select(F.col("main").alias("root")).distinct(), "root", "left_semi")
                              .select(F.col("root").alias("key"), "id", "root").distinct()), roots)
        # The others are compared with each other; where they are few, as a small group.
        rest = undecided(rooted(rest.drop("main"), roots))
        sizes = rest.groupBy("band").agg(F.count("*").alias("n"))
        rest = stored(rest.join(sizes, "band"), "duplicates-rest")
        small = small.unionByName(rest.where(F.col("n") <= CORE_MEMBERS).select(*small.columns))
        many = rest.where(F.col("n") > CORE_MEMBERS).select(F.col("band").alias("key"), "id", "root")
        roots = merged(across(many, many), roots)
    # Small groups have few pairs, and all of different classes are tested.
    small = stored(undecided(rooted(small, roots)), "duplicates-groups")
    roots = merged(links(small.join(small.select("band", F.col("id").alias("b"), F.col("root").alias("b_root")), "band")
                         .where("id < b and root <> b_root")), roots)

    named = firsts if roots is None else firsts.join(roots, "id", "left").withColumn("id", F.coalesce("root", "id"))
    return banded.select("doc_id", "same").join(named.select("same", F.col("id").alias("class_id")), "same", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))
