"""Document fingerprints from the words that tell documents apart.

Very common and very rare words say little about what a document is: only terms within a band of
inverse document frequency count.  A document's distinct terms in the band are sorted, and
several random subsets of the lexicon each hash those that they hold.  Documents that differ in a
few words still agree on the subsets without these words, and small subsets keep agreeing when
many words differ, so the share of equal hashes is a graded likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from urbanpulse.llm.columns import bind
from urbanpulse.llm.common import stored

#: ln(documents / documents with the term): from a fifth of the documents down to one in 1,100.
MIN_IDF, MAX_IDF = 1.6, 7.0
#: Subsets of the lexicon; each in turn holds 1/8, 1/32, 1/128 or 1/512 of the terms.
SUBSETS, SHARE_BITS = 16, (3, 5, 7, 9)
#: A lexicon of up to so many terms (16 bytes each) is sent to all executors.
MAX_SENT_TERMS = 4_000_000
NO_TERM = "-" * 8
IDS_A_BLOCK = 1024


def terms(text: Column) -> Column:
    """Distinct lower-case words, and always the empty word, which stands for the document."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.concat(F.array(F.lit("")), words))


def lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> DataFrame:
    """Hashes (``term``) of all words in the band, counted over every row of ``docs`` (``text``).

    At most e^max_idf times the mean number of distinct words per document can be that frequent,
    so the lexicon stops growing with the number of documents.
    """
    n = docs.count()
    counts = (docs.select(F.explode(terms(F.col("text"))).alias("word")).where("word <> ''")
              .select(F.xxhash64("word").alias("term")).groupBy("term").count())
    idf = F.log(F.lit(float(n)) / F.col("count"))
    return stored(counts.where((idf >= min_idf) & (idf <= max_idf)).select("term"), "imatch-lexicon")


def _marked_terms(text: Column) -> Column:
    """The terms of ``text``, and beside the empty word a hash of all of them, or of a text without words."""
    whole = lambda words: F.when(F.size(words) > 1, F.xxhash64(F.sort_array(words))).when(text != "", F.xxhash64(text))
    return bind(terms(text), lambda words: F.transform(words, lambda w: F.struct(
        F.xxhash64(w).alias("term"), F.when(w == "", whole(words)).alias("whole"))))


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def _subset_hashes(found: Column, whole: Column) -> Column:
    """For each subset of the lexicon the hash of its terms among ``found``, in hexadecimal.

    If no subset has any, all are hashes of ``whole``, or gaps if that is null.
    """
    masks = F.array(*[F.lit((1 << SHARE_BITS[i % len(SHARE_BITS)]) - 1).cast("bigint") for i in range(SUBSETS)])
    held = bind(F.sort_array(found), lambda all_terms: F.transform(masks, lambda mask, i: F.filter(
        all_terms, lambda t: F.xxhash64(t, i).bitwiseAND(mask) == 0)))
    return bind(held, lambda subsets: F.when(
        whole.isNotNull() & F.forall(subsets, lambda some: F.size(some) == 0),
        F.transform(masks, lambda _, i: _hex(F.xxhash64(whole, i)))).otherwise(
        F.transform(subsets, lambda some: F.when(F.size(some) == 0, F.lit(NO_TERM)).otherwise(_hex(F.xxhash64(some))))))


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint``: the subsets' hashes joined into one string.

    Equal texts have equal fingerprints.  Null texts count as empty and have only gaps.  A text
    without a term in any subset is told by all its terms, so only equal content looks equal.  ``keys`` tell texts apart; rows that agree on them are taken as one.
    """
    n_terms = lexicon.count()
    known = lexicon.unionByName(texts.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term")))
    found = (texts.select(*keys, F.inline(_marked_terms(F.col("text"))))
             .join(F.broadcast(known) if n_terms <= MAX_SENT_TERMS else known, "term", "left_semi"))
    held = found.groupBy(*keys).agg(F.collect_set("term").alias("held"), F.max("whole").alias("whole"))
    return held.select(*keys, F.array_join(_subset_hashes(
        F.array_remove("held", F.xxhash64(F.lit(""))), F.col("whole")), "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that hold a term of either text; 1 if both are equal."""
    pairs = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.struct(
        F.substring(a, i * 8 + 1, F.lit(8)).alias("a"), F.substring(b, i * 8 + 1, F.lit(8)).alias("b")))
    used = F.filter(pairs, lambda p: (p.a != NO_TERM) | (p.b != NO_TERM))
    return F.when(a == b, F.lit(1.0)).otherwise(
        bind(used, lambda u: F.size(F.filter(u, lambda p: p.a == p.b)) / F.size(u)))


def neighbours(docs: DataFrame) -> DataFrame:
    """``doc_id, above, above_chars``: the next larger id and its text's length.

    The largest id's neighbour is the smallest.  Ids are ordered in blocks of consecutive
    numbers, which no block can overfill, and the blocks' ends are joined afterwards.
    """
    ids = docs.select("doc_id", F.char_length("text").alias("n"),
                      F.floor(F.col("doc_id") / IDS_A_BLOCK).alias("block"))
    inside = Window.partitionBy("block").orderBy("doc_id")
    blocks = ids.groupBy("block").agg(F.min(F.struct("doc_id", "n")).alias("low"))
    order = Window.orderBy("block")
    following = blocks.select("block", F.coalesce(
        F.lead("low").over(order), F.first("low").over(order)).alias("low"))
    return (ids.withColumn("up", F.lead(F.struct("doc_id", "n")).over(inside))
            .join(following, "block").withColumn("up", F.coalesce("up", "low"))
            .select("doc_id", F.col("up.doc_id").alias("above"), F.col("up.n").alias("above_chars")))


def half_replaced(docs: DataFrame, above: DataFrame) -> DataFrame:
    """``doc_id, text, edited``: the last half of each text gives way to the start of the next one.

    Next is the document with the next smaller id.  ``docs`` has unique ids and no null text;
    ``above`` is what :func:`neighbours` returns.  Only the part of a text that is needed moves.
    """
    heads = docs.join(above, "doc_id").select(
        F.col("above").alias("doc_id"),
        F.expr("left(text, cast(floor(above_chars / 2) as int))").alias("head"))
    return docs.join(heads, "doc_id").select("doc_id", "text", F.expr(
        "concat(left(text, char_length(text) - cast(floor(char_length(text) / 2) as int)), head)").alias("edited"))
