"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Rows are dealt by their ids to partitions, and each partition puts its rows into cover trees of a
bounded size, written once.  Anchors go through all trees in blocks of a bounded size: first for
their positives, then, with the windows that these set, for the negatives.  Every task hands on only
the best few of each anchor, so the anchors' results grow with their number alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from urbanpulse.llm.common import stored
from urbanpulse.llm.cover_tree import NO_SCORE, CoverTree, Search
from urbanpulse.session import new_run_dir

#: Rows of a tree, and anchors searched for together.
TREE_ROWS, BLOCK_ANCHORS = 8_192, 8_192
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of the smallest fitting integer type, zeros behind short ones."""
    lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    kind = np.result_type(*(np.min_scalar_type(min(-1, int(f))) if f < 0 else np.min_scalar_type(-1 - int(f))
                            for f in (values.min(initial=0), values.max(initial=0))))
    rows = np.zeros((len(vectors), width), kind)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def plant(rows: DataFrame, width: int) -> DataFrame:
    """Cover trees over all of ``rows`` (``id, label, vector``), as ``tree`` in binary form."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            all_rows = pa.Table.from_batches(held).combine_chunks()
            ids, labels = (all_rows.column(c).to_numpy() for c in ("id", "label"))
            tree = CoverTree.build(ids, labels, _matrix(all_rows.column("vector").combine_chunks(), width))
            return pa.RecordBatch.from_arrays([pa.array([tree.to_bytes()], pa.binary())], ["tree"])

        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS // 8):
                held.append(batch.slice(at, TREE_ROWS // 8))
                size += held[-1].num_rows
                if size >= TREE_ROWS:
                    yield out()
                    held, size = [], 0
        if size:
            yield out()

    return rows.select("id", "label", "vector").mapInArrow(build, "tree binary")


def _search(trees: DataFrame, anchors: CoverTree, owner: np.ndarray, low: np.ndarray, high: np.ndarray,
            positives: np.ndarray | None, keep: int) -> DataFrame:
    """The ``keep`` best rows of each query in all trees; without ``positives`` those of the anchor's own label."""
    sent = trees.sparkSession.sparkContext.broadcast((anchors, owner, low, high, positives))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, owner, low, high, positives = sent.value
        search = Search(anchors, owner, low, high, positives is None, keep)
        for batch in batches:
            for raw in batch.column("tree"):
                search.visit(CoverTree.from_bytes(raw.as_py()))
        query, rank = np.nonzero(search.scores > NO_SCORE)
        positive = np.zeros(len(owner), np.int64) if positives is None else positives
        columns = (anchors.ids[owner[query]], positive[query], high[query], search.ids[query, rank], search.scores[query, rank])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["anchor_id", "positive_id", "positive_score", "id", "score"])

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return trees.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def mine(rows: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``id`` and ``label`` (whole numbers), ``vector`` (an array of them) and ``anchor``, which
    marks the rows to find negatives for.  A score is the inner product with the anchor.  Positives are
    the ``positives`` best other rows of the anchor's label; for each of them the ``negatives`` best rows of
    other labels are returned whose score is at least ``least_percent`` of the positive's and at most equal
    to it.  Of equal scores the smaller id comes first.

    Rows with a null id, label, vector or component take no part; short vectors go on with zeros.
    Repeated rows count once; of different rows with one id, that with the smallest label and vector
    counts.  Other columns are ignored.  Scores beyond 64 bits are an error.
    """
    spark = rows.sparkSession
    whole = rows.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    dealt = whole.select(F.col("id").cast("bigint"), F.struct(
        F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"),
        F.coalesce("anchor", F.lit(False)).alias("anchor")).alias("row"))
    single = (dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
              .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    kept = stored(single, "negatives-rows")
    width, n_anchors = kept.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    trees = stored(plant(kept, width or 0), "negatives-trees")

    folder = new_run_dir(spark, "negatives-found")
    n_blocks = -(-n_anchors // BLOCK_ANCHORS)
    block = F.pmod(F.xxhash64("id"), F.lit(max(n_blocks, 1)))
    for number in range(n_blocks):
        chosen = kept.where("anchor").where(block == number).select("id", "label", "vector").toArrow().combine_chunks()
        if not len(chosen):
            continue
        ids, labels = (chosen.column(c).to_numpy() for c in ("id", "label"))
        vectors = _matrix(chosen.column("vector").combine_chunks(), width)
        anchors = CoverTree(ids, labels, vectors, np.zeros(0), np.zeros((0, 5), np.int64), np.zeros(0))
        everything = np.full(len(ids), -NO_SCORE)
        first = _search(trees, anchors, np.arange(len(ids)), -everything, everything, None, positives).toArrow()
        place = {number: i for i, number in enumerate(ids.tolist())}
        owner = np.array([place[i] for i in first.column("anchor_id").to_pylist()], np.int64)
        high = first.column("score").to_numpy()
        # Rounded up; hundreds and the rest apart, as the product may pass 64 bits.
        low = high // 100 * least_percent - (-(high % 100) * least_percent // 100)
        found = _search(trees, anchors, owner, low, high, first.column("id").to_numpy(), negatives)
        found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={number}")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return spark.read.schema(schema).parquet(folder).drop("block") if n_anchors else spark.createDataFrame([], schema)
