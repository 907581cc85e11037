"""SentencePiece ids of whole texts from a table of distinct chunks.

No piece of a suitable model runs from a letter into a white-space marker, so merges never cross
the start of a marked word.  Each distinct marked word is segmented once per worker, and a text's
ids are its words' ids joined by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from urbanpulse.llm.common import slices

WORDS_KEPT = 600_000
MARKER = "▁"
#: A run of markers or spaces with what follows it.
MARKED = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


class ChunkTable(dict):
    """Ids of marked words, by the word without its first marker."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.numbers = list(range(len(pieces)))  # shared, as a new object for each id would fill memory
        same = self.model.encode(f"a b　c\td") != self.model.encode("a b c d")
        self.splits = same and not any(MARKER in p.lstrip(MARKER) for p in pieces)

    def words(self, text: str) -> list[str]:
        """The text's marked words in order, each without its first marker."""
        if not text:
            return []
        if "  " in text or MARKER in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in MARKED.findall(" " + text)]
        return text.split(" ")

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            new = list(words)
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self[word] = tuple(map(self.numbers.__getitem__, ids))
        if "" in words:  # a marker with nothing behind it
            self[""] = (self.model.piece_to_id(MARKER),)

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.splits:
            return self.model.encode(texts, num_threads=1)
        split = [self.words(t) for t in texts]
        self.learn(set().union(*split))
        return [[i for w in words for i in self[w]] for words in split]


@lru_cache(maxsize=2)
def _table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


def encode_pieces(docs: DataFrame, model: bytes, end: bool = True) -> DataFrame:
    """``doc_id, ids, decoded``: piece ids of every whole text, and the text they decode to.

    ``model`` is the content of a SentencePiece model file.  ``end`` adds the model's end id.
    Null texts count as empty; repeated rows are encoded each; other columns are ignored.
    Models whose pieces or normalisation cross white space are given whole texts instead.
    """
    proto = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(proto.value)
        last = [table.model.eos_id()] if end else []
        for some in slices(batches, 128):
            ids = [x + last for x in table.encode([t or "" for t in some.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(table.model.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
