"""Visits of users to the site, kept current as their events stream in.

A visit is a user's events with pauses of at most ``gap`` minutes.  The stream keeps a summary per user and
minute: first and last event, and the distinct events, so that an event delivered twice counts once.  All
events of a minute belong to one visit, and neighbouring minutes are joined into visits when the result is
read.  Late events only change their own minute, yet may extend a visit or join two.  Because the state is
keyed by user and minute, a user with very many events does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.sources import dataset_root
from marketmart.sources.tables import table_path
from marketmart.streaming.jobs import read_stream, run_until_caught_up

GAP_MINUTES = 30
MINUTE_KEYS = ["user_id", "minute"]


def events_per_minute(events: DataFrame) -> DataFrame:
    """Per user and minute: first and last event, and hashes of the distinct events and purchases."""
    minute = F.unix_date(F.to_date("ts")).cast("long") * 1440 + F.hour("ts") * 60 + F.minute("ts")
    # A hash passes over NULLs, so which columns are NULL goes into it as well.
    event = F.xxhash64(*events.columns, *(F.col(c).isNull() for c in events.columns))
    return (events.where("user_id is not null and ts is not null").groupBy("user_id", minute.alias("minute"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.collect_set(event).alias("events"),
                 F.collect_set(F.when(F.col("event_type") == "purchase", event)).alias("purchases")))


def sessions(minutes: DataFrame, gap: int = GAP_MINUTES) -> DataFrame:
    """Visits from the current ``events_per_minute``: start, end, events and purchases of each."""
    if gap < 1:
        raise ValueError("the gap is at least one minute")
    in_order = Window.partitionBy("user_id").orderBy("minute")
    pause = F.col("first_ts") - F.lag("last_ts").over(in_order)
    begins = F.coalesce(pause > F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap)), F.lit(True))
    return (minutes.select(*MINUTE_KEYS, "first_ts", "last_ts", F.size("events").alias("events"), F.size("purchases").alias("purchases"))
            .withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(in_order))
            .groupBy("user_id", "visit")
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
                 F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
            .drop("visit"))


def run_event_sessions(spark: SparkSession, location: str, gap: int = GAP_MINUTES) -> DataFrame:
    """Take in the events that have arrived since the last run and return all visits."""
    stream = events_per_minute(read_stream(spark, table_path(location, "events"), "events"))
    return sessions(run_until_caught_up(stream, MINUTE_KEYS, dataset_root(spark, location, "streams", "event_minutes")), gap)


# The same in DuckDB's SQL, over all events at once.
EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts), max(ts), count(*), count(*) FILTER (WHERE event_type = 'purchase') FROM numbered GROUP BY user_id, visit
"""
