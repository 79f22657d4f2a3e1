"""Declared input schemas and validated loading of the marketplace tables.

Each table is read from Parquet, checked against its declared columns and types, and projected
to exactly those columns.  Extra columns are ignored; a missing column or an incompatible type
fails fast with ``SchemaError`` before any job runs.  Compatible types are widened with a cast
(for example integer ids to strings, or ``decimal(10,2)`` prices to ``decimal(18,2)``), which
Catalyst folds into the scan's projection; column pruning and filter pushdown still reach the
Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Logical table name -> file stem in the source folder.
TABLE_FILES = {
    "users": "buyers",
    "orders": "shop_orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
}

# Tables that only some jobs read, and that the mart does without.
EXTRA_TABLE_FILES = {"products": "products", "events": "events", "order_arrivals": "order_arrivals"}

MONEY = T.DecimalType(18, 2)

SCHEMAS = {
    "users": T.StructType([
        T.StructField("buyer_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("region", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("buyer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_ts", T.TimestampNTZType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("delivery_cost", MONEY),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
    ]),
}

EXTRA_SCHEMAS = {
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "order_arrivals": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_arrived", T.DateType()),
        T.StructField("items_arrived", T.DateType()),
    ]),
}

# Key column of each table, used by profiling.
TABLE_KEYS = {
    "users": "buyer_id",
    "orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "review_id",
}

# Columns the mart does without; they are filled with NULL unless a job asks for complete tables.
OPTIONAL_COLUMNS = {
    "order_reviews": {"review_creation_date", "review_answer_timestamp"},
    "order_items": {"order_item_id", "product_id", "seller_id"},
}


class SchemaError(ValueError):
    """An input table lacks a required column or holds it in an incompatible type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _compatible(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(target, T.StringType):
        # Ids may arrive as integers; they are only compared and counted.
        return isinstance(source, (T.StringType,) + _INTEGRAL)
    if isinstance(target, T.IntegerType):
        return isinstance(source, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(target, T.LongType):
        return isinstance(source, _INTEGRAL)
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.DecimalType):
            return (source.scale <= target.scale
                    and source.precision - source.scale <= target.precision - target.scale)
        return isinstance(source, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(target, T.TimestampNTZType):
        # Wall-clock times: a date widens to midnight.
        return isinstance(source, (T.TimestampNTZType, T.DateType))
    return False


def schema_of(table: str) -> T.StructType:
    """The declared schema of a table, by its logical name."""
    return SCHEMAS[table] if table in SCHEMAS else EXTRA_SCHEMAS[table]


def conform(df: DataFrame, table: str, complete: bool = False) -> DataFrame:
    """Project ``df`` to the declared schema of ``table``, casting compatible types."""
    schema = schema_of(table)
    present = {f.name: f.dataType for f in df.schema.fields}
    optional = set() if complete else OPTIONAL_COLUMNS.get(table, set())
    columns = []
    for field in schema.fields:
        if field.name not in present:
            if field.name in optional:
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise SchemaError(f"{table}: required column {field.name!r} is missing")
        source = present[field.name]
        if not _compatible(source, field.dataType):
            raise SchemaError(
                f"{table}: column {field.name!r} has type {source.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        columns.append(col if source == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{(TABLE_FILES | EXTRA_TABLE_FILES)[table]}.parquet"


def read_table(spark: SparkSession, location: str, table: str, complete: bool = False) -> DataFrame:
    """Read one logical table from ``location`` and conform it to its declared schema.

    With ``complete``, columns that only some jobs need are required too.
    """
    return conform(spark.read.parquet(table_path(location, table)), table, complete)


class Tables:
    """The five inputs of the mart, each conformed to its declared schema.

    A table may be given as a function that loads it; it is then read, and its schema checked, when a job
    first asks for it.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        if tables.keys() != SCHEMAS.keys():
            raise TypeError(f"expected the tables {', '.join(SCHEMAS)}")
        self._tables = tables

    def get(self, name: str) -> DataFrame:
        table = self._tables[name]
        if callable(table):
            table = self._tables[name] = table()
        return table

    orders = property(lambda self: self.get("orders"))
    users = property(lambda self: self.get("users"))
    order_items = property(lambda self: self.get("order_items"))
    order_payments = property(lambda self: self.get("order_payments"))
    order_reviews = property(lambda self: self.get("order_reviews"))


def load_tables(spark: SparkSession, location: str, complete: bool = False) -> Tables:
    """The five tables under ``location``, each read with a validated schema on first use; see read_table."""
    return Tables(**{name: partial(read_table, spark, location, name, complete) for name in SCHEMAS})


def tables_from(orders, users, order_items, order_payments, order_reviews) -> Tables:
    """Build ``Tables`` from DataFrames already in memory (conformed the same way)."""
    return Tables(
        orders=conform(orders, "orders"),
        users=conform(users, "users"),
        order_items=conform(order_items, "order_items"),
        order_payments=conform(order_payments, "order_payments"),
        order_reviews=conform(order_reviews, "order_reviews"),
    )
