"""Sets of outputs that are replaced together.

Every run writes its outputs to a folder of its own.  Only when all of them have been written does the folder
join the list of versions, and readers take the latest one.  A stopped run therefore leaves the previous set
in force.  Old folders are kept.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketmart.sources.store import is_complete, read_stored

VERSION_SCHEMA = "published_at bigint, folder string"


def new_version(root: str) -> str:
    """A folder under ``root`` that nobody has used yet."""
    return f"{root}/version-{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, root: str, folder: str) -> None:
    """Make the finished outputs in ``folder`` the current set."""
    (spark.createDataFrame([(time.time_ns(), folder)], VERSION_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/versions"))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the current set, or None if none has been published."""
    if not is_complete(spark, f"{root}/versions"):
        return None
    latest = read_stored(spark, f"{root}/versions", VERSION_SCHEMA).orderBy(F.desc("published_at")).first()
    return latest.folder if latest else None
