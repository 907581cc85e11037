"""Loading raw feeds into the typed tables that the analyses read.

Each feed's lines are parsed once and written once, valid rows and rejected lines side by side.  The
typed tables, the quarantine and the count per file are then read from that copy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from urbanpulse.session import new_run_dir
from urbanpulse.sources import ingest
from urbanpulse.sources.tables import TABLE_SCHEMAS, conform, table_path

#: The typed table that each feed's lines make, and how they are parsed.
FEEDS: dict[str, tuple[str, Callable[[DataFrame], ingest.IngestResult]]] = {
    "dock": ("dock_readings", ingest.ingest_dock_feed),
    "arrival": ("arrival_polls", ingest.ingest_arrival_feed),
    "accident": ("accident_persons", ingest.ingest_accident_reports),
}


def store_ingest(result: ingest.IngestResult, path: str) -> ingest.IngestResult:
    """Write a quarantining ingest to the new folder ``path`` in one job, and read its parts from there."""
    result.checked.write.partitionBy("valid").parquet(path)
    stored = result.checked.sparkSession.read.schema(result.checked.schema).parquet(path)
    return ingest.IngestResult(stored.where("valid").select(*result.rows.columns),
                               stored.where("not valid").select(*result.rejected.columns), stored)


def _content(df: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes, which tell tables apart whatever their order."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, or check that an earlier run wrote the same rows there.

    Nothing is ever overwritten.  Other rows at ``path``, or part of them after a broken-off run, are an error.
    """
    try:
        present = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df.write.parquet(path)
        return
    if _content(present) != _content(df):
        raise ValueError(f"{path} holds other rows than this load, or only part of them; load into a new folder")


def load_feeds(lines: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the typed tables of ``lines`` to ``folder`` and return the number of lines per file and outcome.

    ``lines`` has the numbered lines (``source_file, line_no, line``) of any of the feeds in ``FEEDS``.
    Each gives ``<folder>/<table>.parquet`` with exactly the table's columns, and rejected lines in
    ``<folder>/quarantine/<feed>``.  A second run over the same lines leaves both as they are.

    Returns ``feed, source_file, n_lines, n_loaded, n_rejected, n_header``; every line is loaded,
    rejected, or (accidents only) dropped as a copy of the header.
    """
    counts = []
    for feed, feed_lines in lines.items():
        table, parse = FEEDS[feed]
        stored = store_ingest(parse(feed_lines), new_run_dir(feed_lines.sparkSession, f"load-{feed}"))
        write_once(conform(stored.rows, TABLE_SCHEMAS[table]), table_path(folder, table))
        write_once(stored.rejected, f"{folder.rstrip('/')}/quarantine/{feed}")
        one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        seen = feed_lines.select("source_file", one.alias("n_lines"), zero.alias("n_loaded"), zero.alias("n_rejected"))
        parsed = stored.checked.select("source_file", zero.alias("n_lines"), F.col("valid").cast("bigint").alias("n_loaded"),
                                       (~F.col("valid")).cast("bigint").alias("n_rejected"))
        counts.append(seen.unionByName(parsed).groupBy(F.lit(feed).alias("feed"), "source_file")
                      .agg(*[F.sum(n).alias(n) for n in ("n_lines", "n_loaded", "n_rejected")])
                      .withColumn("n_header", F.col("n_lines") - F.col("n_loaded") - F.col("n_rejected")))
    return reduce(DataFrame.unionByName, counts)


# The same counts in DuckDB's SQL, from the stored lines and the statements for each feed's valid rows.
LOAD_CITY_FEEDS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, source_file, n_lines, coalesce(n_loaded, 0) AS n_loaded,
       n_lines - coalesce(n_loaded, 0) - n_header AS n_rejected, n_header
FROM (SELECT source_file, count(*) AS n_lines, count(*) FILTER ({header}) AS n_header
      FROM {feed}_feed_lines GROUP BY source_file)
LEFT JOIN (SELECT {name} AS source_file, count(*) AS n_loaded FROM ({valid}) GROUP BY 1) USING (source_file)"""
    for feed, name, valid, header in (
        ("dock", "source_file", ingest.INGEST_DOCK_FEED_SQL, "false"),
        ("arrival", "feed_file", ingest.INGEST_ARRIVAL_FEED_SQL, "false"),
        ("accident", "source_file", ingest.INGEST_ACCIDENT_REPORTS_SQL,
         "line = (SELECT line FROM accident_feed_lines WHERE line_no = 1 ORDER BY source_file LIMIT 1)")))
