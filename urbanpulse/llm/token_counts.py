"""Token counts of whole documents, however long.

A tokenizer holds offsets and intermediate strings for all of the text that it is given, so very
long documents are encoded in overlapping chunks.  Neighbouring chunks are spliced at a boundary
that both agree on and that the text beyond the chunk cannot change; where there is none, the
overlap is widened.  Texts of one chunk are counted word by word from a table of distinct words.
The counts equal those of the whole text.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from urbanpulse.llm.common import slices

#: Words whose counts a worker keeps.
WORDS_KEPT = 400_000
#: White space as Unicode defines it; Python's own class has some control characters too.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the white space before it, or the white space that ends a text.
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads, kept for the life of the Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)  # words are kept here, with their counts alone
    return tokenizer


class WordCounts(dict):
    """Token counts of words with the white space before them, each encoded once.

    The standard byte-level pre-tokenizer always starts a token where white space follows
    something else, so the counts of a text's words add up.  Under any other definition
    ``splits`` is false and texts are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer, rules = load_tokenizer(definition), json.loads(definition)
        before = rules.get("pre_tokenizer") or {}
        self.splits = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                       and not before.get("add_prefix_space") and not rules.get("normalizer")
                       and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{WHITE}]", t["content"])
                                   for t in rules.get("added_tokens", [])))

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.splits:
            return self._encoded(texts)
        split = [WORD.findall(t) for t in texts]
        words = set().union(*split)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            new = list(words)
        self.update(zip(new, self._encoded(new)))
        return [sum(map(self.__getitem__, w)) for w in split]


@lru_cache(maxsize=2)
def _word_counts(definition: str) -> WordCounts:
    return WordCounts(definition)


def word_starts(encoding: Encoding, start: int, low: int, high: int) -> dict[int, int]:
    """Position in the document, from ``low`` to ``high``, of each pre-token's first character: index of its first token."""
    words, offsets = encoding.word_ids, encoding.offsets
    first, stop = (bisect_left(offsets, (at - start,)) for at in (low, high + 1))
    return {start + offsets[k][0]: k for k in range(first, stop) if not k or words[k] != words[k - 1]}


def count_long(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, from chunks of ``chunk`` characters that share ``overlap`` characters.

    Byte-level pre-tokens are found from left to right, and what follows a boundary depends only
    on the text after it.  A boundary of the left chunk is final if the longest special token
    would still fit behind it; if the right chunk has the same boundary, all that it holds from
    there on is what the whole text would give.
    """
    guard = 2 + max([0, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    total, start, end, size = 0, 0, min(chunk, len(text)), chunk
    left = tokenizer.encode(text[:end], add_special_tokens=False)
    first = 0  # of the left chunk's tokens, the first not yet counted
    while end < len(text):
        shared, wanted, common = overlap, end + size - overlap, []
        while not common:
            begin = max(start, end - shared)
            starts = {p: k for p, k in word_starts(left, start, begin + 1, end - guard).items() if k >= first}
            if starts or begin == start:
                right = tokenizer.encode(text[begin:wanted], add_special_tokens=False)
                ahead = word_starts(right, begin, begin, end)
                common = [p for p in starts if p in ahead]
            if begin == start:
                break
            shared *= 2
        if common:
            cut = common[len(common) // 2]
            total += starts[cut] - first
            first, size = ahead[cut], chunk
        else:
            # The right chunk begins where the left one did and replaces it.  The next one is twice as
            # long, so an unbroken text costs in proportion to its length.
            size *= 2
        left, start, end = right, begin, min(wanted, len(text))
    return total + len(left) - first


def count_tokens(docs: DataFrame, tokenizer_json: str, chunk: int = 32_768,
                 overlap: int = 1_024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (``doc_id, text``).

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer file.  Null texts count as empty,
    repeated rows are counted each, other columns are ignored.  No token is added; special
    strings within a text are single tokens, as the library treats them by default.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, words = load_tokenizer(definition.value), _word_counts(definition.value)
        for part in slices(batches, 256):
            texts = [t or "" for t in part.column("text").to_pylist()]
            short = [t if len(t) <= chunk else "" for t in texts]
            counts = words.count(short)
            for i, text in enumerate(texts):
                if len(text) > chunk:
                    counts[i] = count_long(tokenizer, text, chunk, overlap)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
