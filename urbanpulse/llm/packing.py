"""Pack token streams of documents into sequences of a fixed length.

All documents are laid end to end and cut into windows.  A first pass encodes the texts and notes
each document's place within its partition; prefix sums over the partitions' totals turn places
into positions in the whole stream; a second pass cuts there.  Only the last window can be short.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from urbanpulse.llm.common import slices, stored

WORDS_KEPT = 1_000_000
#: Characters that Python takes for white space and Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """Ids (little-endian, 4 bytes each) of words between white space, for tokenizers that drop it.

    New words are encoded together by the library, held apart by one of its special tokens.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark_id, added = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.mark = added.content

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            new = list(words)
        plain = [w for w in new if self.mark not in w]
        self.update((w, self.whole(w)) for w in new if self.mark in w)
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = np.frombuffer(self.whole(self.mark.join(some)), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist(), strict=True):
                self[word] = raw[start:end]
                start = end + 4


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def encode(docs: DataFrame, tokenizer_json: str, end_id: int, by_word: bool) -> DataFrame:
    """Token ids of every text with their place in the partition: ``part, place, doc_id, n, ids``.

    ``ids`` are little-endian 32-bit numbers, ``end_id`` last; null texts count as empty.
    ``by_word`` says that the tokenizer drops white space and never looks across it, so each
    distinct word is encoded once per worker.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ending = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, place = _word_ids(definition.value), TaskContext.get().partitionId(), 0
        for some in slices(batches):
            texts, ids = [t or "" for t in some.column("text").to_pylist()], []
            if by_word:
                words = [None if SEPARATORS.search(t) else t.split() for t in texts]
                known.learn(set().union(*(w for w in words if w)))
                ids = [known.whole(t) if w is None else b"".join(map(known.__getitem__, w))
                       for t, w in zip(texts, words)]
            else:
                ids = [known.whole(t) for t in texts]
            ids = [x + ending for x in ids]
            n = np.array([len(x) // 4 for x in ids], np.int64)
            places = place + np.cumsum(n) - n
            place = int(places[-1] + n[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), pa.array(places), some.column("doc_id"),
                 pa.array(n), pa.array(ids, pa.binary())], ["part", "place", "doc_id", "n", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"part int, place bigint, doc_id {kind}, n bigint, ids binary")


def pack(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1,
         by_word: bool = False) -> DataFrame:
    """Cut the stream of all documents into sequences of ``length`` tokens.

    Returns a row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset, continues``.  ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence, and ``continues`` marks pieces that go on in the next sequence.
    Every id, the end id included, lies in exactly one piece; repeated rows are packed each.
    """
    encoded = stored(encode(docs, tokenizer_json, end_id, by_word), "packing-ids")
    # One row per partition of the first pass: small, whatever the documents hold.
    totals = encoded.groupBy("part").agg(F.max(F.col("place") + F.col("n")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", "n", "ids", (F.col("base") + F.col("place")).alias("at"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in slices(batches):
            rows, out = [], {k: [] for k in ("start", "length", "ids", "doc_tokens", "sequence_id",
                                             "offset", "continues")}
            for i, (n, ids, at) in enumerate(zip(*(some.column(c).to_pylist() for c in ("n", "ids", "at")))):
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(n - start, length - offset)
                    rows.append(i)
                    for k, v in zip(out, (start, size, ids[4 * start:4 * (start + size)], n, sequence,
                                          offset, start + size < n)):
                        out[k].append(v)
                    start += size
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id").take(pa.array(rows, pa.int32())),
                 *(pa.array(v, pa.binary() if k == "ids" else pa.bool_() if k == "continues" else pa.int64())
                   for k, v in out.items())], ["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids binary, "
                                  "doc_tokens bigint, sequence_id bigint, offset bigint, continues boolean")
