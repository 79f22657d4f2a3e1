"""Cleaning of the source tables: repeated rows, known errors, and rows that belong to no order or buyer.

Every checked table keeps all its distinct rows in one folder, split by ``rejected_for``: rows to work with
have the reason ``none``.  Each row also tells how often it was delivered (``copies``) and whether a repair
changed it (``repaired``), so every figure of the report can be counted again from what is stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.operators.orders import repaired_score
from marketmart.sources.store import read_stored, store_and_reload
from marketmart.sources.tables import SCHEMAS, TABLE_FILES, Tables, tables_from
from marketmart.sources.versions import latest_version, new_version, publish_version

KEPT = "none"
NO_BUYER, UNKNOWN_BUYER, NO_ORDER = "order without buyer", "buyer unknown", "order unknown or rejected"
REPORT_COLUMNS = ["table_name", "rows_read", "repeats_dropped", "rows_rejected", "rows_kept", "rows_repaired"]


def repaired_status(status: Column, config: MartConfig = DEFAULT_CONFIG) -> Column:
    """The status without spaces around it; delivered and canceled in their usual spelling, whatever the case."""
    trimmed = F.trim(status)
    for usual in config.statuses:
        trimmed = F.when(F.lower(trimmed) == usual.lower(), usual).otherwise(trimmed)
    return trimmed


def repairs(config: MartConfig = DEFAULT_CONFIG) -> dict[str, dict[str, Column]]:
    """By table and column, the corrected value."""
    return {
        "users": {"region": F.trim("region")},
        "orders": {"order_status": repaired_status(F.col("order_status"), config)},
        "order_reviews": {"review_score": repaired_score(F.col("review_score"), config.max_score, config.score_divisor)},
    }


def checked(table: DataFrame, repair: dict[str, Column], rejected_for: Column, known: DataFrame | None = None) -> DataFrame:
    """The distinct rows of ``table``, repaired, with copies, repaired and rejected_for.

    ``known`` holds the valid values of one column; ``rejected_for`` may ask whether ``_known`` is set.
    Values are looked up as delivered, before any repair.
    """
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    if known is not None:
        rows = rows.join(known.distinct().withColumn("_known", F.lit(True)), known.columns, "left")
    changed = reduce(Column.__or__, (~F.col(c).eqNullSafe(new) for c, new in repair.items()), F.lit(False))
    return rows.select(*(repair[c].alias(c) if c in repair else c for c in table.columns), "copies",
                       changed.alias("repaired"), rejected_for.alias("rejected_for"))


def counts_of(table_name: str, rows: DataFrame) -> DataFrame:
    """One line of the report, counted from a checked table."""
    kept = F.col("rejected_for") == KEPT
    return rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats_dropped"),
        F.count_if(~kept).alias("rows_rejected"), F.count_if(kept).alias("rows_kept"),
        F.count_if(kept & F.col("repaired")).alias("rows_repaired"),
    ).select(F.lit(table_name).alias("table_name"), *REPORT_COLUMNS[1:])


def clean_source_tables(tables: Tables, root: str, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Check the five tables, store the results under ``root`` as a new version, and return the report.

    Besides the checked tables, the version holds ``rejected_rows`` (table, reason and the row as JSON) and
    ``report``.  All of them replace the previous version at once.
    """
    spark, folder = tables.orders.sparkSession, new_version(root)
    repair = repairs(config)

    def store(name: str, rejected_for: Column = F.lit(KEPT), known: DataFrame | None = None) -> DataFrame:
        rows = checked(tables.get(name), repair.get(name, {}), rejected_for, known)
        path = f"{folder}/{TABLE_FILES[name]}"
        rows.write.partitionBy("rejected_for").parquet(path)
        return read_stored(spark, path, rows.schema)

    stored = {"users": store("users")}
    bought = F.when(F.col("buyer_id").isNull(), NO_BUYER).when(F.col("_known").isNull(), UNKNOWN_BUYER).otherwise(KEPT)
    stored["orders"] = store("orders", bought, tables.users.select("buyer_id"))
    ordered = F.when(F.col("_known").isNull(), NO_ORDER).otherwise(KEPT)
    orders = stored["orders"].where(F.col("rejected_for") == KEPT).select("order_id")
    children = [name for name in SCHEMAS if name not in stored]
    with ThreadPoolExecutor(len(children)) as pool:
        stored |= zip(children, pool.map(lambda name: store(name, ordered, orders), children), strict=True)

    rejected = [rows.where(F.col("rejected_for") != KEPT).select(
        F.lit(TABLE_FILES[name]).alias("table_name"), F.col("rejected_for").alias("reason"),
        F.to_json(F.struct(*SCHEMAS[name].names)).alias("row")) for name, rows in stored.items()]
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{folder}/rejected_rows")
    report = store_and_reload(reduce(DataFrame.unionByName, (counts_of(TABLE_FILES[n], rows) for n, rows in stored.items()))
                              .coalesce(1), f"{folder}/report")
    publish_version(spark, root, folder)
    return report


def cleaned_tables(spark: SparkSession, root: str) -> Tables:
    """The kept rows of the latest version under ``root``, ready for the mart and all other jobs."""
    folder = latest_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no cleaned tables under {root}; run the cleaning job first")
    return tables_from(**{name: read_stored(spark, f"{folder}/{file}").where(F.col("rejected_for") == KEPT)
                          for name, file in TABLE_FILES.items()})


# The report in DuckDB's SQL.
CLEAN_SOURCE_TABLES_SQL = """
WITH b AS (SELECT DISTINCT * FROM buyers), o AS (SELECT DISTINCT * FROM shop_orders),
kept AS (SELECT * FROM o WHERE buyer_id IN (SELECT buyer_id FROM b WHERE buyer_id IS NOT NULL)),
fixed AS (SELECT *, trim(order_status, ' ') AS s FROM kept),
i AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM order_payments), r AS (SELECT DISTINCT * FROM order_reviews),
lines AS (
  SELECT 'buyers' AS t, (SELECT count(*) FROM buyers) AS n, count(*) AS d, count(*) AS k,
         count(*) FILTER (WHERE trim(region, ' ') <> region) AS c FROM b
  UNION ALL
  SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM o), count(*),
         count(*) FILTER (WHERE CASE lower(s) WHEN 'доставлено' THEN 'Доставлено' WHEN 'отменено' THEN 'Отменено' ELSE s END
                                <> order_status) FROM fixed
  UNION ALL
  SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM i), count(*), 0
  FROM i WHERE order_id IN (SELECT order_id FROM kept)
  UNION ALL
  SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM p), count(*), 0
  FROM p WHERE order_id IN (SELECT order_id FROM kept)
  UNION ALL
  SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM r), count(*),
         count(*) FILTER (WHERE review_score > 5) FROM r WHERE order_id IN (SELECT order_id FROM kept)
)
SELECT t, n, n - d, d - k, k, c FROM lines
"""
