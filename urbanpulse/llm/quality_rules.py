"""Quality rules: plain counts, and how far a text's histograms are from those of its language.

Prose of one language spreads its characters over classes, and its words over the language's most
common ones, in much the same way everywhere.  Each text's two histograms are compared with those of
its own language by Jensen-Shannon distance, so other languages never decide about it.  Short texts
scatter widely, so a histogram takes part only from a minimum length on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from urbanpulse.llm.columns import bind
from urbanpulse.llm.common import stored

#: So many of a language's words, those that most of its documents hold, make up its word histogram.
COMMON_WORDS = 25
#: Words with a smaller usual share are compared as one: a text of a hundred words may well lack each of them.
MIN_SHARE = 0.01
SYMBOLS = "#*$%&|<>"
#: Classes of visible characters, as sets for regular expressions; the rest is a class of its own.
CLASSES = [r"a-z\p{Ll}", r"\p{Lu}", r"\p{N}", SYMBOLS, ".,;:!?'\"()-"]
MIN_CLASS_CHARS, MIN_COMMON_WORDS = 200, 100
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.30, 0.21
#: From so many words on a language's mean histogram is stable, however large the rest of the corpus is.
MIN_LANGUAGE_WORDS = 10_000
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of five found twice or more in ``words``, the first one included."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda p: F.sort_array(F.transform(F.filter(
            F.transform(p, lambda x, k: F.struct(x.i.alias("i"), (
                x.h.eqNullSafe(F.get(p, k - 1).h) | x.h.eqNullSafe(F.get(p, k + 1).h)).alias("again"))),
            lambda x: x.again), lambda x: x.i)))
        return F.aggregate(twice, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                           lambda s, i: F.struct(i.alias("last"), (s.n + F.least(F.lit(WINDOW), i - s.last)).alias("n")),
                           lambda s: s.n)

    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return bind(words, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(bind(
        runs(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))))


def class_counts(visible: Column) -> Column:
    """Characters of ``visible`` in each class; the commonest class is taken out first."""
    return bind(F.regexp_replace(visible, f"[{CLASSES[0]}]+", ""), lambda rest: F.array(
        F.char_length(visible) - F.char_length(rest),
        *[F.char_length(F.regexp_replace(rest, f"[^{c}]+", "")) for c in CLASSES[1:]]))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def common_words(docs: DataFrame) -> DataFrame:
    """``lang, usual_words``: hashes of the words that most documents of each language hold.

    Counting documents rather than occurrences keeps texts that repeat a word from making it common.
    Each task passes on only its own commonest words of a language.
    """
    held = docs.where("lang is not null").select("lang", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    counts = held.groupBy("lang", F.xxhash64("word").alias("word")).count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    return (counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
            .groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("usual_words")))


def common_counts(words: Column, usual: Column) -> Column:
    """How often each word of ``usual`` (hashes) occurs in ``words``; null if ``usual`` is."""
    return bind(F.filter(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.array_contains(usual, h)),
                lambda hits: F.transform(usual, lambda c: F.size(hits) - F.size(F.array_remove(hits, c))))


def measures(docs: DataFrame, usual_words: DataFrame) -> DataFrame:
    """Counts and histograms of every row of ``docs`` (``doc_id, text, lang``).

    ``usual_words`` is what :func:`common_words` returns, one short row per language.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = _words(text)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select("doc_id", "lang", "text").join(usual_words, "lang", "left").select(
        "doc_id", "lang", bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        bind(words, lambda w: F.struct(
            F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"),
            common_counts(w, F.col("usual_words")).alias("common"), bind(F.array_join(w, ""), lambda v: F.struct(
                F.char_length(v).alias("n"), class_counts(v).alias("by_class"))).alias("chars"))).alias("w"),
    ).select("doc_id", "lang", "w.n_words", F.col("w.chars.n").alias("word_chars"),
             F.get("w.chars.by_class", F.lit(CLASSES.index(SYMBOLS))).alias("n_symbols"), "n_dup_lines",
             "w.n_repeat_words", _with_rest(F.col("w.chars.by_class"), F.col("w.chars.n")).alias("classes"),
             _with_rest(F.col("w.common"), F.col("w.n_words")).alias("common"))


def _with_rest(counts: Column, total: Column) -> Column:
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0), lambda a, x: a + x)))


def references(measured: DataFrame) -> DataFrame:
    """``lang, usual_classes, usual_common``: mean histograms of every language with enough words.

    Each document weighs the same.
    """
    def usual(name: str, size: int) -> Column:
        return F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(size)]).alias(f"usual_{name}")

    shares = measured.where("lang is not null").select("lang", "n_words", *[_shares(F.col(c)).alias(c) for c in ("classes", "common")])
    return (shares.groupBy("lang").agg(F.sum("n_words").alias("n"), usual("classes", len(CLASSES) + 1),
                                       usual("common", COMMON_WORDS + 1))
            .where(F.col("n") >= MIN_LANGUAGE_WORDS).drop("n"))


def _shares(counts: Column) -> Column:
    """A histogram that sums up to one; null if it is empty."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return bind(total, lambda n: F.when(n > 0, F.transform(counts, lambda x: x / n)))


def pooled(histogram: Column, usual: Column) -> Column:
    """``histogram`` with all values whose usual share is small moved into one more at its end."""
    part = lambda chosen: F.zip_with(histogram, usual, lambda x, u: F.when(chosen(u), x.cast("double")).otherwise(F.lit(0.0)))
    return F.concat(part(lambda u: u >= MIN_SHARE),
                    F.array(F.aggregate(part(lambda u: u < MIN_SHARE), F.lit(0.0), lambda a, x: a + x)))


def distance(counts: Column, usual: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) from a histogram to a mean one; null if either is missing."""
    def term(a: Column, mean: Column) -> Column:
        return F.when(a > 0, a * F.log2(a / mean)).otherwise(F.lit(0.0))

    parts = F.zip_with(_shares(counts), usual, lambda p, q: term(p, (p + q) / 2) + term(q, (p + q) / 2))
    return bind(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2,
                lambda d: F.when(d.isNotNull(), F.sqrt(F.greatest(F.lit(0.0), d))))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (``doc_id, text, lang``).

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated runs of five.
    ``kept``: not that, and each histogram of a long enough text is near its language's.
    Null and empty texts have no words and fail; repeated rows are judged each; other columns are
    ignored; where a text has no language, or one of too few words, only the counts decide.
    """
    measured = stored(measures(docs, stored(common_words(docs), "quality-words")), "quality-measures")
    known = stored(references(measured), "quality-references")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = (((F.col("word_chars") >= MIN_CLASS_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
           | ((F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)))
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (measured.join(known, "lang", "left").select("doc_id", *[F.col(c).cast("bigint").alias(c) for c in longs], failed.alias("base_failed"),
                            distance(F.col("classes"), F.col("usual_classes")).alias("class_distance"),
                            distance(*[pooled(F.col(c), F.col("usual_common")) for c in ("common", "usual_common")]).alias("word_distance"))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))))
