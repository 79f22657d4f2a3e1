"""Funnels: how many users take a series of steps, in order and within a time limit, per day of the first."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions import round_div

STEPS = ("view", "click", "purchase")
LIMIT_HOURS = 24


def step_completions(events: DataFrame, steps: tuple[str, ...] = STEPS, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """Per user and day with a first step, how many steps the best attempt of that day completed (1 or more).

    Simultaneous events never follow each other, so a user's events are merged per moment.  The earliest
    completion of the steps from k to m after a moment is the least, over all later events of step k, of the
    completion of the steps after k from there; one backward pass per k and m gives it.  A user's
    events are dealt out by day, each day with the following ones that the limit reaches, so a user with very
    many events is spread over many tasks.
    """
    if len(steps) < 2 or len(set(steps)) < len(steps):
        raise ValueError("a funnel has two or more different steps")
    kind = F.col("event_type")
    moments = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & kind.isin(list(steps)))
               .groupBy("user_id", "ts").agg(*(F.max(kind == step).alias(f"is_{k}") for k, step in enumerate(steps))))
    reach = ceil(limit_hours / 24)
    dealt = moments.withColumn("entry_date", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(reach)), lambda days: F.date_sub(F.to_date("ts"), days))))
    later = Window.partitionBy("user_id", "entry_date").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)

    def earliest(k: int, done: Column) -> Column:
        return F.min(F.when(F.col(f"is_{k}"), done)).over(later)

    last = len(steps) - 1
    for k in range(last, 0, -1):
        dealt = dealt.withColumns({f"done_{k}_{m}": earliest(k, F.col("ts") if m == k else F.col(f"done_{k + 1}_{m}"))
                                   for m in range(k, last + 1)})
    ends = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(limit_hours))
    completed = F.lit(1)
    for m in range(1, last + 1):
        completed += F.coalesce(F.col(f"done_1_{m}") <= ends, F.lit(False)).cast("int")
    return (dealt.where(F.col("is_0") & (F.to_date("ts") == F.col("entry_date")))
            .groupBy("user_id", "entry_date").agg(F.max(completed).alias("completed")))


def event_funnels(events: DataFrame, steps: tuple[str, ...] = STEPS, limit_hours: int = LIMIT_HOURS,
                  names: tuple[str, ...] = ("viewers", "clickers", "purchasers")) -> DataFrame:
    """Per day: users with the first step, those who went on to each further one, and the percentage who finished."""
    counts = [F.count_if(F.col("completed") > k).alias(name) for k, name in enumerate(names)]
    daily = step_completions(events, steps, limit_hours).groupBy("entry_date").agg(*counts)
    share = round_div(F.col(names[-1]) * 100, F.col(names[0]), precision=5)
    return daily.select("entry_date", *names, share.alias(f"{steps[-1]}_share"))


# The same in DuckDB's SQL: every view joined with every later click and purchase.
EVENT_FUNNELS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
entries AS (
  SELECT CAST(v.ts AS DATE) AS entry_date, v.user_id, count(c.ts) > 0 AS clicked, count(p.ts) > 0 AS purchased
  FROM e v
  LEFT JOIN e c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
  LEFT JOIN e p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
  WHERE v.event_type = 'view' GROUP BY ALL
),
daily AS (
  SELECT entry_date, count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (WHERE clicked) AS clickers,
         count(DISTINCT user_id) FILTER (WHERE purchased) AS purchasers
  FROM entries GROUP BY entry_date
)
SELECT entry_date, viewers, clickers, purchasers,
       CAST(((2 * 10000 * purchasers + viewers) // (2 * viewers)) * 0.01 AS DECIMAL(5,2)) FROM daily
"""
