"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them with all their columns;
the last returns the pieces of the packed sequences.  Documents without an id cannot be followed
from stage to stage and are left out by the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanpulse.llm import jobs, near_duplicates, packing, quality_rules, repeated_strings
from urbanpulse.llm.common import stored
from urbanpulse.sources.tables import load_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look like no known language."""
    return _only(docs, quality_rules.judge(docs).where("kept"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly of low quality; without any labels keep all.

    Labelled documents that earlier stages dropped are learned from too: most bad examples are among them.
    """
    model = jobs.quality_model(spark, tables_dir)
    return _only(docs, jobs.quality_scores(docs, model).where("predicted = 1")) if len(model.labels) else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, that with the smallest id."""
    first = near_duplicates.near_duplicates(docs).where("doc_id = class_id")
    return _only(docs, first).dropDuplicates(["doc_id"])


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings that several documents share; documents of nothing else go."""
    cut = (repeated_strings.remove_repeats(docs, as_text=True).where("kept <> ''")
           .select("doc_id", F.col("kept").alias("text")).dropDuplicates(["doc_id"]))
    return (docs.drop("text", "n_chars").join(cut, "doc_id")
            .withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts and cut their stream into sequences of 2,048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json", None).read_text("utf-8"), by_word=True)


STAGES = [
    ("quality rules", keep_prose),
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
