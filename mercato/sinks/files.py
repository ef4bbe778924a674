"""Text-file sinks: one-file CSV output and numbered lines.

Line numbers are assigned without funnelling rows through one task: the lines
are checkpointed to the shared checkpoint folder (fixing their partitions),
each partition is counted, and a running sum over the per-partition counts —
one row per partition, a bound set by the partition count, not the data —
gives every partition its starting number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.session import checkpointed


def sorted_lines(lines: DataFrame) -> DataFrame:
    """``lines`` in order, checkpointed so that their partitions are fixed.

    Equal lines are told apart by a row number, so however often a line repeats
    its copies can be spread over several partitions.
    """
    told_apart = lines.select("line", F.monotonically_increasing_id().alias("copy"))
    return checkpointed(told_apart.orderBy("line", "copy").select("line"))


def number_lines(lines: DataFrame, first: int = 1) -> DataFrame:
    """``(line_no, line)`` numbered consecutively from ``first``.

    ``lines`` should already be checkpointed or written, so that its
    partitions are fixed; the numbering then follows partition order and the
    order of rows within each partition.
    """
    tagged = lines.select(
        "line",
        F.spark_partition_id().alias("_p"),
        F.monotonically_increasing_id().alias("_m"),
    )
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_p").select(
        (F.lit(first) + F.col("_off") + within).cast("int").alias("line_no"), "line"
    )


def numbered_file_lines(lines: DataFrame, header: str) -> DataFrame:
    """Header as line 1, then the data lines numbered from 2."""
    head = lines.sparkSession.range(1).select(
        F.lit(1).alias("line_no"), F.lit(header).alias("line")
    )
    return head.unionByName(number_lines(lines, first=2))


def write_single_text_file(numbered: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as one UTF-8 text file under ``path``.

    ``numbered`` comes from :func:`numbered_file_lines` over checkpointed
    lines, so its partitions are already in line order (header first);
    ``coalesce(1)`` concatenates them in that order without a sort. Only this
    final write is one task (a file is one stream); rendering, sorting and
    numbering stayed parallel. The previous content of ``path`` is replaced.
    """
    numbered.coalesce(1).select("line").write.mode("overwrite").option("lineSep", "\n").text(path)
