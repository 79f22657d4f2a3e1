"""Reading the text tables, and naming shared folders for what the operators store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketmart.sources.store import storage_root


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (one file or a folder of part files) under ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet in the shared storage folder, for one run's intermediate table."""
    return f"{storage_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that lost executors cost no recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
