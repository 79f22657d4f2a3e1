"""Structured Streaming jobs: order- and customer-level aggregates maintained as rows arrive.

Each job aggregates a streaming DataFrame per order or buyer record; Spark keeps the
per-key aggregation state in its state store and checkpoints progress, so the result does not
depend on arrival order and late rows still count (no watermark: nothing is ever dropped).

Output uses update mode through ``foreachBatch``: every micro-batch writes the keys it changed to
its own folder ``updates/batch_id=N``.  A micro-batch replayed after a failure rewrites the same
folder, so nothing is counted twice.  The current result is, per key, the row of the latest
batch.  Every ``compact_every`` batches the current result is stored as a snapshot, so reading
it costs one snapshot plus the batches after it, not every batch ever written.  For large
state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.operators import orders, scope
from marketmart.sources import dataset_root, read_stored, read_table, write_table
from marketmart.sources.tables import conform, schema_of, table_path


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder`` or its subfolders
    (optionally filtered by file-name ``glob``), with the table's declared schema."""
    reader = spark.readStream.schema(schema_of(table)).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), table)


# Micro-batches between two snapshots of a streaming result.
DEFAULT_COMPACT_EVERY = 20


class UpsertLog:
    """Changed rows per micro-batch, and the latest row per key across batches.

    ``updates/batch_id=N`` holds the rows batch N changed.  ``snapshots/upto=N`` holds the latest
    row per key after batch N; it counts only once ``snapshot_commits/upto=N`` exists, which is
    written after the snapshot has committed, so a failed compaction is simply ignored.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys
        self.last_batch: int | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/updates/batch_id={batch_id}")
        self.last_batch = batch_id

    def snapshot_upto(self, spark: SparkSession) -> int | None:
        """Last batch covered by a committed snapshot, or None."""
        try:
            commits = spark.read.parquet(f"{self.path}/snapshot_commits")
        except AnalysisException:
            return None
        return commits.agg(F.max("upto")).first()[0]

    def latest(self, spark: SparkSession, schema) -> DataFrame:
        columns = schema.names
        upto = self.snapshot_upto(spark)
        parts = []
        if upto is not None:
            snapshot = read_stored(spark, f"{self.path}/snapshots/upto={upto}")
            parts.append(snapshot.select(*columns, F.lit(upto).cast("bigint").alias("batch_id")))
        try:
            updates = spark.read.parquet(f"{self.path}/updates")
        except AnalysisException:
            updates = None
        if updates is not None:
            if upto is not None:
                updates = updates.where(F.col("batch_id") > upto)
            parts.append(updates.select(*columns, F.col("batch_id").cast("bigint")))
        if not parts:
            return spark.createDataFrame([], schema)
        rows = reduce(DataFrame.unionByName, parts)
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return (rows.withColumn("_newest", F.row_number().over(newest))
                .where(F.col("_newest") == 1)
                .select(*[f.name for f in schema.fields]))

    def compact(self, spark: SparkSession, schema, upto: int) -> None:
        """Store the latest row per key after batch ``upto`` as the snapshot later reads use."""
        write_table(self.latest(spark, schema), f"{self.path}/snapshots/upto={upto}")
        spark.createDataFrame([(True,)], "committed boolean").write.mode("overwrite").parquet(
            f"{self.path}/snapshot_commits/upto={upto}")


def run_until_caught_up(aggregated: DataFrame, keys: list[str], path: str,
                        compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Process everything available now, checkpointing under ``path``; return the result.

    A rerun resumes from the checkpoint: files already processed are not read again.  Once
    ``compact_every`` batches have run since the last snapshot, a new snapshot is stored.
    """
    spark = aggregated.sparkSession
    log = UpsertLog(f"{path}/output", keys)
    query = (aggregated.writeStream.outputMode("update")
             .foreachBatch(log.write_batch)
             .option("checkpointLocation", f"{path}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if log.last_batch is not None:
        upto = log.snapshot_upto(spark)
        if log.last_batch - (-1 if upto is None else upto) >= compact_every:
            log.compact(spark, aggregated.schema, log.last_batch)
    return log.latest(spark, aggregated.schema)


# --- Streaming operators (streaming DataFrame in, streaming aggregate out) --------------------

def streaming_order_costs(items: DataFrame) -> DataFrame:
    return orders.order_costs(items)


def streaming_order_ratings(reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    return orders.order_ratings(reviews, config)


def streaming_first_payment_types(payments: DataFrame) -> DataFrame:
    return orders.first_payment_types(payments)


def streaming_buyer_activity(orders_stream: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running first and last order, order count and cancellations per buyer record.

    Buyer records are not joined here: a streaming join cannot split the rows of a buyer with very
    many orders, and it would read all buyers again in every micro-batch.
    """
    return scope.filter_order_status(orders_stream, config.statuses).groupBy("buyer_id").agg(
        F.min("order_purchase_ts").alias("first_order_ts"),
        F.max("order_purchase_ts").alias("last_order_ts"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == config.canceled).alias("num_canceled_orders"),
    )


def region_order_counts(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Orders per region from the current ``streaming_buyer_activity``."""
    return (activity.join(users.select("buyer_id", "region"), "buyer_id", "left")
            .groupBy("region").agg(F.sum("total_orders").alias("order_count")))


def user_activity(activity: DataFrame, users: DataFrame) -> DataFrame:
    """The current ``streaming_buyer_activity`` per person and region."""
    return activity.join(users, "buyer_id", "left").groupBy("user_id", "region").agg(
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("num_canceled_orders").alias("num_canceled_orders"),
    )


# --- Jobs over a source folder ----------------------------------------------------------------

def _source(spark: SparkSession, location: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(location, table), table)


def _state(spark: SparkSession, location: str, name: str) -> str:
    return dataset_root(spark, location, "streams", name)


def run_streaming_order_costs(spark: SparkSession, location: str) -> DataFrame:
    stream = streaming_order_costs(_source(spark, location, "order_items"))
    return run_until_caught_up(stream, ["order_id"], _state(spark, location, "order_costs"))


def run_streaming_order_ratings(spark: SparkSession, location: str) -> DataFrame:
    stream = streaming_order_ratings(_source(spark, location, "order_reviews"))
    return run_until_caught_up(stream, ["order_id"], _state(spark, location, "order_ratings"))


def run_streaming_first_payment_types(spark: SparkSession, location: str) -> DataFrame:
    stream = streaming_first_payment_types(_source(spark, location, "order_payments"))
    return run_until_caught_up(stream, ["order_id"],
                               _state(spark, location, "first_payment_types"))


def _buyer_activity(spark: SparkSession, location: str, name: str) -> DataFrame:
    stream = streaming_buyer_activity(_source(spark, location, "orders"))
    return run_until_caught_up(stream, ["buyer_id"], _state(spark, location, name))


def run_streaming_region_order_counts(spark: SparkSession, location: str) -> DataFrame:
    activity = _buyer_activity(spark, location, "region_counts_by_buyer")
    return region_order_counts(activity, read_table(spark, location, "users"))


def run_streaming_user_activity(spark: SparkSession, location: str) -> DataFrame:
    activity = _buyer_activity(spark, location, "user_activity_by_buyer")
    return user_activity(activity, read_table(spark, location, "users"))


def run_streaming_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Delivered orders and their cost per purchase day, from the streams of orders and of items.

    Each stream keeps its own state per order, so neither waits for the other and nothing is dropped;
    the two current results meet when the revenue is read.
    """
    delivered = scope.filter_order_status(_source(spark, location, "orders"), [DEFAULT_CONFIG.delivered])
    days = run_until_caught_up(
        delivered.groupBy("order_id").agg(F.to_date(F.max("order_purchase_ts")).alias("order_date")),
        ["order_id"], _state(spark, location, "revenue_orders"))
    costs = run_until_caught_up(streaming_order_costs(_source(spark, location, "order_items")),
                                ["order_id"], _state(spark, location, "revenue_costs"))
    return (days.join(costs.where("order_cost is not null"), "order_id").groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.sum("order_cost").cast("decimal(28,2)").alias("revenue")))
