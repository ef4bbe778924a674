"""Numbering all rows of a table in a given order without gathering them."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import staged


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``: 1, 2, 3 and so on in ``order``, which should tell all rows apart.

    Rows are dealt into ranges and sorted there. The number of rows in each range,
    one number a partition, gives the rank at which the next range begins.
    """
    spark = rows.sparkSession
    # The numbers given here hold the partition in the upper bits and the row's place below.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(placed.withColumn("place", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("place", 33)
    totals = sorted((r.part, r.n) for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    offsets = accumulate((n for _, n in totals), initial=1)
    first = spark.createDataFrame([(p, o) for (p, _), o in zip(totals, offsets)], "of_part long, first_rank long")
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    joined = placed.join(F.broadcast(first), part == F.col("of_part"))
    return joined.withColumn("rank", F.col("first_rank") + within).drop("place", "of_part", "first_rank")
