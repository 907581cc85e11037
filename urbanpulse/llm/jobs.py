"""Corpus jobs over a folder of Parquet tables: ``job(spark, tables_dir) -> DataFrame``.

Tokenizer and model files are read on the driver from the folder that ``TOKENIZER_DIR`` names, or
from ``tokenizer_dir``.  Jobs keep intermediates below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from urbanpulse.llm import (byte_bpe, collocations, cross_entropy, hard_negatives, imatch, near_duplicates,
                            packing, pieces, quality_neighbours, quality_rules, repeated_strings, token_counts, warc)
from urbanpulse.llm.common import stored
from urbanpulse.session import new_run_dir
from urbanpulse.sources.tables import load_table


def tokenizer_file(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and list the records read back from them.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``: of pages with equal HTML
    the one with the largest id is stored as a response, and the others revisit it.
    """
    pages = load_table(spark, tables_dir, "pages")
    records = warc.mark_revisits(pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("page_id").alias("rank"), F.col("url").alias("target_uri"), F.col("html").alias("payload")))
    folder = new_run_dir(spark, "warc")
    archives = warc.write_monolithic(records, f"{folder}/monolithic")
    found = warc.read_records(warc.require_whole(warc.normalise(archives, f"{folder}/members"), archives))
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", number("refers_to").alias("refers_to"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document; the limit is 1,024 tokens."""
    counts = token_counts.count_tokens(load_table(spark, tables_dir, "documents"),
                                       tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text("utf-8"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie when all are packed into sequences of 2,048, by piece."""
    packed = packing.pack(load_table(spark, tables_dir, "documents"),
                          tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text("utf-8"), by_word=True)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "continues")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    encoded = pieces.encode_pieces(load_table(spark, tables_dir, "documents"),
                                   tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes())
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike neighbours are.

    In the copy the last half is replaced by the start of the document with the next smaller id.
    """
    docs = load_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = imatch.lexicon(docs)
    above = stored(imatch.neighbours(docs), "imatch-neighbours")
    texts = imatch.half_replaced(docs, above).select(
        "doc_id", F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("side", "text"))
    keys = ["doc_id", "n_chars", "edited_sha256"]
    found = imatch.fingerprints(texts, lexicon, [*keys, "side"])
    both = stored(found.groupBy(*keys).agg(*[F.max(F.when(F.col("side") == i, F.col("fingerprint"))).alias(name)
                                             for i, name in enumerate(("fingerprint", "edited_fingerprint"))]),
                  "imatch-fingerprints")
    following = both.join(above, "doc_id").select(F.col("above").alias("doc_id"),
                                                  F.col("fingerprint").alias("next_fingerprint"))
    return both.join(following, "doc_id").select(
        *keys, "fingerprint", "edited_fingerprint",
        imatch.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        imatch.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from known languages and verdict of every document."""
    return quality_rules.judge(load_table(spark, tables_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from all learning, to test on: a quarter, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: quality of every document by its labelled neighbours."""
    return quality_scores(load_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))


def quality_model(spark: SparkSession, tables_dir: str) -> quality_neighbours.Neighbours:
    """Learn from all labelled documents that are not held out."""
    docs, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality_neighbours.learn(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def quality_scores(docs: DataFrame, model: quality_neighbours.Neighbours) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    return quality_neighbours.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss of every document under models of good documents and of all, and their difference."""
    docs, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    good = labels.where(~held_out() & (F.col("quality") == 1)).select("doc_id")
    return cross_entropy.score(docs, good).withColumn("held_out", held_out())


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, class_id``: the class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(load_table(spark, tables_dir, "documents"))


def document_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur twice, as a digest."""
    cut = repeated_strings.remove_repeats(load_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding and its nearest of the same label, close ones of other labels.

    Components are rounded down to 1/256.  The label of every seventh embedding is moved on by one,
    as labels that are wrong now and then are what mining has to stand.
    """
    table = load_table(spark, tables_dir, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    rows = table.select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
        (F.col("vec_id") % 100 == 0).alias("anchor"))
    return hard_negatives.mine(rows)


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    encoded = byte_bpe.encode_texts(load_table(spark, tables_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text("utf-8"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return collocations.collocations(load_table(spark, tables_dir, "documents"))
