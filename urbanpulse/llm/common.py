"""Helpers shared by the corpus operators: stored intermediates, batches and shared files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from urbanpulse.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written table.

    Later steps read the files, so a lost executor never costs more than reading them again.
    """
    path = f"{new_run_dir(df.sparkSession, label)}"
    df.write.option("compression", "lz4").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to at most ``rows`` rows, so that few Python objects live at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's or file's URI, and its path there."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace(":", "://", 1))
