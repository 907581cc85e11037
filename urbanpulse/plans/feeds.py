"""Checks on raw feed lines before ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from urbanpulse.operators.aggregates import count_by


def feed_line_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feed, source_file, n_lines, n_blank, n_distinct`` for every delivered file.

    ``feeds`` maps a feed label (``dock``, ``arrival``, ``accident``) to its
    ``source_file, line_no, line`` rows.  Lines are first collapsed to distinct
    texts per file with their counts (combined map-side), then summed per file.
    """
    labelled = None
    for label, lines in feeds.items():
        part = lines.select(F.lit(label).alias("feed"), "source_file", "line")
        labelled = part if labelled is None else labelled.unionByName(part)
    per_text = count_by(labelled, "feed", "source_file", "line", name="_c")
    return per_text.groupBy("feed", "source_file").agg(
        F.sum("_c").cast("bigint").alias("n_lines"),
        F.sum(F.when(F.col("line") == "", F.col("_c")).otherwise(0)).cast("bigint")
         .alias("n_blank"),
        F.count(F.lit(1)).alias("n_distinct"))


FEED_LINE_COUNTS_SQL = """
WITH l AS (SELECT 'dock' AS feed, source_file, line FROM dock_feed_lines
           UNION ALL SELECT 'arrival', source_file, line FROM arrival_feed_lines
           UNION ALL SELECT 'accident', source_file, line FROM accident_feed_lines)
SELECT feed, source_file, count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_blank,
       count(DISTINCT line) AS n_distinct
FROM l GROUP BY feed, source_file"""
