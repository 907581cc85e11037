"""Quality scores by vote of the nearest labelled documents.

A text's terms are its pairs of neighbouring bytes, hashed into a fixed number of columns, and the
repetition of a word right after itself.  Latent semantic analysis of labelled documents maps
terms to a few dimensions.  The labelled vectors go to every executor; each document is compared
with all of them by exact cosine, in blocks, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from urbanpulse.llm.common import slices

COLUMN_BITS = 11
REPEAT_WEIGHT = 1.0
DIMENSIONS, NEIGHBOURS, SHARPNESS = 64, 25, 4
#: Votes of an average labelled document that join each ballot; they decide where nothing is similar.
PRIOR_VOTES = 5.0
#: Labelled documents to learn from, at most: those with the smallest hashes of their ids.
MAX_LABELLED = 8_000
#: Rows that are widened to full precision at a time while fitting.
FIT_ROWS = 512


def term_vector(text: str) -> np.ndarray:
    """Square roots of the terms' shares in the text; zeros for an empty one."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    columns = ((raw[:-1] << 8 | raw[1:]) * np.uint32(2654435761)) >> np.uint32(32 - COLUMN_BITS)
    counts = np.bincount(columns, minlength=1 << COLUMN_BITS) / max(1, len(raw))
    words = text.split()
    repeated = sum(map(eq, words[1:], words)) / max(1, len(words))
    return np.sqrt(np.append(counts, REPEAT_WEIGHT * repeated)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Labelled vectors and what maps a text's terms to their space; some 4 MB."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> Neighbours:
        """Learn from rows of ``terms``, which stay in half precision; larger copies are made of blocks only."""
        n, width = terms.shape
        blocks = [slice(at, at + FIT_ROWS) for at in range(0, n, FIT_ROWS)]
        seen = sum(((terms[b] > 0).sum(axis=0) for b in blocks), np.zeros(width, np.int64))
        weights = np.log((1 + n) / (1 + seen)).astype(np.float32) + np.float32(0.1)
        products = np.zeros((width, width), np.float32)
        for b in blocks:
            weighted = _unit(terms[b] * weights)
            products += weighted.T @ weighted
        projection = np.linalg.eigh(products)[1][:, ::-1][:, :DIMENSIONS].copy()
        vectors = [_unit(_unit(terms[b] * weights) @ projection) for b in blocks]
        return cls(weights, projection, np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *vectors]), labels.astype(np.float32))

    def score(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        cosines = _unit(_unit(terms * self.weights) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(cosines, nearest, 1), 0, 1) ** SHARPNESS
        return (((votes * self.labels[nearest]).sum(axis=1) + PRIOR_VOTES * self.labels.mean())
                / (votes.sum(axis=1) + PRIOR_VOTES)).clip(0, 1)


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Neighbours:
    """Fit on the documents of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``) marks.

    Rows without an id or label are left out.  More than ``max_labelled`` labelled ids are thinned
    by a hash of the id, so what is fitted and sent out keeps its size.
    """
    chosen = (labels.where("doc_id is not null and label is not null").select("doc_id", "label")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [term_vector(t or "").astype(np.float16).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.binary())], ["label", "terms"])

    width = (1 << COLUMN_BITS) + 1

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(t.as_buffer(), np.float16), y.as_py()) for b in batches for t, y in zip(b.column("terms"), b.column("label"))]
        terms = np.stack([t for t, _ in rows]) if rows else np.zeros((0, width), np.float16)
        model = Neighbours.fit(terms, np.array([y for _, y in rows], np.float32))
        names = [f.name for f in fields(model)]
        yield pa.RecordBatch.from_arrays([pa.array([getattr(model, n).astype(np.float32).tobytes()]) for n in names], names)

    # At most ``max_labelled`` short rows meet in one task, so the driver only sees the fitted model.
    row = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
           .select(F.col("label").cast("double"), "text").mapInArrow(vectors, "label double, terms binary").repartition(1)
           .mapInArrow(fit, ", ".join(f"{f.name} binary" for f in fields(Neighbours))).first())
    weights, projection, known, marks = (np.frombuffer(value, np.float32) for value in row)
    return Neighbours(weights, projection.reshape(-1, DIMENSIONS), known.reshape(-1, DIMENSIONS), marks)


def score(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: 0 to 1, higher where label 1 is likelier.

    Null texts count as empty and get the labels' mean; repeated rows are scored each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            terms = np.stack([term_vector(t or "") for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sent.value.score(terms), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
