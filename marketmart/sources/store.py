"""Stored outputs: where tables live, and how they are written and read back.

Outputs are Parquet folders under a storage root: the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session (a laptop or a test) without that setting
gets a fresh private folder; on a cluster the setting is required, because a folder on the
driver's disk is not visible to the executors.  Writing replaces the previous contents of the
folder in one Spark job, so rerunning after a failure leaves one complete copy, never two.
Spark's commit protocol writes the ``_SUCCESS`` marker only when the whole job has committed,
and reads insist on it, so a folder left behind by a failed write is never read as if it were
complete.  Reading back a written table also cuts the lineage of a long plan.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """The shared storage folder of the session; in local mode a new private folder if unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster; "
                               "stored outputs are written there")
        root = tempfile.mkdtemp(prefix="marketmart-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def dataset_root(spark: SparkSession, source_location: str, *parts: str) -> str:
    """A folder for outputs derived from ``source_location``, distinct per source folder."""
    has_scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source_location)
    place = source_location.rstrip("/") if has_scheme else os.path.abspath(source_location)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    base = os.path.basename(os.path.normpath(source_location)) or "data"
    return "/".join([storage_root(spark), "marketmart", f"{base}-{tag}", *parts])


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


class IncompleteOutputError(RuntimeError):
    """A stored output has no commit marker: its last write failed; rerun the job."""


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a committed write (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_stored(spark: SparkSession, path: str, schema=None,
                require_complete: bool = True) -> DataFrame:
    """Read a stored output; refuse a folder whose last write did not commit."""
    if require_complete and not is_complete(spark, path):
        raise IncompleteOutputError(f"{path} has no committed output; rerun the job that writes it")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy, with the same schema."""
    write_table(df, path)
    return read_stored(df.sparkSession, path, df.schema)
