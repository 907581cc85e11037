"""Byte-level BPE ids of whole texts, encoded in fragments between forced boundaries.

Two bytes that never stand side by side inside any token of the vocabulary can never be merged, so
a text may be cut between them and the parts encoded on their own.  In prose nearly every word ends
at such a cut.  Each distinct fragment is encoded once per worker, and a text's ids are those of its
fragments, one after another.

The tokenizer first splits a text by a pattern.  Cuts are left out where that pattern would read the
text behind them differently: after white space, and before an apostrophe, which may start a
contraction.  Added tokens are found first and never cut.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from urbanpulse.llm.common import slices

#: Fragments that a worker remembers, and the longest of them in bytes.
FRAGMENTS_KEPT, LONGEST_KEPT = 400_000, 64
#: Last bytes of white space in UTF-8; other characters may share those of the longer ones.
WHITE_ENDS = sorted({c.encode()[-1] for c in "\t\n\v\f\r \x85\xa0     　"
                     + "".join(map(chr, range(0x2000, 0x200B)))})
#: Bytes of text cut at a time.
BLOCK = 1 << 22


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and the byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def splittable(rules: dict) -> bool:
    """Whether a tokenizer definition reads texts as the cuts assume: byte-level, standard pattern, no rewriting."""
    before, model = rules.get("pre_tokenizer") or {}, rules["model"]
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not rules.get("normalizer") and model.get("type") == "BPE" and not model.get("dropout")
            and not any(model.get(k) for k in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules.get("added_tokens", [])))


def forced_boundaries(vocabulary: Iterable[str]) -> np.ndarray:
    """For each pair of bytes whether a text may always be cut between them."""
    byte_of, cut = byte_characters(), np.ones((256, 256), bool)
    for token in vocabulary:
        raw = [byte_of[c] for c in token if c in byte_of]
        cut[raw[:-1], raw[1:]] = False
    cut[WHITE_ENDS] = False
    cut[:, ord("'")] = False
    cut[:, 0x80:0xC0] = False  # inside a character
    return cut


class FragmentIds(dict):
    """Ids (little-endian, 4 bytes each) of fragments and what they decode to, by the fragments' UTF-8 bytes.

    A cut never falls inside a character, so decoding fragment by fragment gives the whole text's decoding.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.cut = forced_boundaries(rules["model"]["vocab"]).ravel() if splittable(rules) else None
        added = sorted((t["content"] for t in rules.get("added_tokens", [])), key=len, reverse=True)
        self.mark = added[0] if added else None
        self.mark_id = self.tokenizer.token_to_id(self.mark) if added else None
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in added)) if added else None

    def fragments(self, raw: bytes) -> list[bytes]:
        """``raw`` cut at every forced boundary that lies outside of added tokens."""
        if self.cut is None or len(raw) < 2:
            return [raw]
        edges = [0]
        for at in range(0, len(raw) - 1, BLOCK):
            part = np.frombuffer(raw[at:at + BLOCK + 1], np.uint8).astype(np.uint16)
            edges += (np.flatnonzero(self.cut[(part[:-1] << 8) | part[1:]]) + (at + 1)).tolist()
        edges.append(len(raw))
        if self.added and (spans := [m.span() for m in self.added.finditer(raw)]):
            points = np.array(edges)
            starts, ends = np.array(spans).T
            inside = np.searchsorted(starts, points, "left") > np.searchsorted(ends, points, "right")
            edges = np.union1d(points[~inside], np.array(spans).ravel()).tolist()
        return [raw[a:b] for a, b in zip(edges, edges[1:])]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: list[bytes]) -> None:
        """Encode fragments, many at a time with an added token between them, and decode the ids again."""
        if self.mark and self.cut is not None:
            alone = [f for f in new if self.added.search(f)]
            new = [f for f in new if not self.added.search(f)] if alone else new
        else:
            alone, new = new, []
        for fragment in alone:
            ids = self._ids(fragment.decode())
            self[fragment] = ids.tobytes(), self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            ids = self._ids(self.mark.join(f.decode() for f in some))
            texts = self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode().split(self.mark.encode())
            ends = (np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4).tolist()
            raw = ids.tobytes()
            for fragment, start, end, text in zip(some, [0, *(e + 4 for e in ends[:-1])], ends, texts, strict=True):
                # Almost every fragment decodes to itself; one object then serves as both.
                self[fragment] = raw[start:end], fragment if text == fragment else text

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its ids, and what they decode to."""
        split = [self.fragments(t.encode()) for t in texts]
        wanted = set().union(*split)
        new = [f for f in wanted if f not in self]
        if len(self) + len(new) > FRAGMENTS_KEPT:
            self.clear()
            new = list(wanted)
        self._learn(new)
        found = []
        for fragments in split:
            ids, decoded = zip(*map(self.__getitem__, fragments))
            found.append((b"".join(ids), b"".join(decoded)))
        for fragment in new:
            if len(fragment) > LONGEST_KEPT:
                del self[fragment]
        return found


@lru_cache(maxsize=2)
def _fragment_ids(definition: str) -> FragmentIds:
    return FragmentIds(definition)


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer file; ``ids`` are little-endian
    32-bit numbers and equal the library's for the whole text, without added tokens of its own.
    ``decoded`` is the text that the ids give, special tokens included.  Null texts count as empty,
    repeated rows are encoded each, other columns are ignored.  Definitions that rewrite texts or
    split them in another way are given whole texts.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _fragment_ids(definition.value)
        for some in slices(batches, 128):
            ids, decoded = zip(*known.encode([t or "" for t in some.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(decoded, pa.binary()).cast(pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary, decoded string")
