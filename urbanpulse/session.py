"""Session settings and shared scratch folders.

The analyses never create a session themselves; a caller hands one in.  This
module holds the settings the jobs are tuned for and the rule for where jobs
put intermediate files: always below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs assume.  Wall-clock timestamps are zone-free, but a few
# conversions (streaming trigger time) go through the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "urbanpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage files write below it, so that every
    executor sees the same files and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_conf(spark: SparkSession, values: dict[str, str]):
    """Temporarily set session options, restoring the previous values after.

    Streaming queries copy the session's options when they start, so wrapping
    ``start()`` is enough to give one query its own shuffle width.
    """
    keys = {k: str(v) for k, v in values.items()}
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        yield spark
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def cut_lineage(df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used where several outputs derive from one intermediate result, so the
    input is scanned once and a lost executor only costs re-reading the
    written copy.  A session without a checkpoint folder is an error.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
