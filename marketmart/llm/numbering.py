"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096


def number_within(df: DataFrame, group: str, order: list[str], out: str,
                  cells: int = CELLS) -> DataFrame:
    """Add ``out``: positions 0, 1, 2, ... inside each value of ``group``, without gaps.

    Rows of a group are spread over ``cells`` parts by a hash of the ``order`` columns.  Each part is
    numbered on its own and starts where the parts before it end, so no task sees a whole group.
    Rows equal in all ``order`` columns take consecutive numbers in any order.
    """
    cell: Column = F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int")
    counts = df.groupBy(F.col(group).alias("_g"), cell.alias("_c")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_g", "_c", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    numbered = df.withColumn("_cell", cell).withColumn("_i", F.row_number().over(inside))
    return (numbered.join(starts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_cell") == F.col("_c")))
            .withColumn(out, F.col("_start") + F.col("_i") - 1)
            .drop("_cell", "_i", "_g", "_c", "_start"))
