"""Finding license statements in texts with ordered signature rules.

Rules are looked up by keyword: each word of a text that is some rule's keyword
fetches those rules, and only their regular expressions run, on the words around
it. A match inside a longer one is suppressed, and of rules that match the same
words the first in order counts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.llm.columns import plain_words
from mercato.llm.license_rules import RULES

CONTEXT = 40  # words on either side that an expression can reach


@dataclass(frozen=True)
class LicenseRule:
    """``pattern`` over words, with one keyword in ``<>``; a ``fixed`` rule is never suppressed."""

    label: str
    pattern: str
    fixed: bool = False

    def parts(self) -> tuple[str, str, str]:
        """What stands before the keyword, the keyword, and what follows it."""
        before, keyword, after = re.fullmatch(r"(.*)<(\w+)>(.*)", self.pattern).groups()
        return before, keyword, after


def standard_rules() -> list[LicenseRule]:
    return [LicenseRule(*line.split(None, 1)) for line in RULES.strip().splitlines()]


def detections(docs: DataFrame, carried: list[str], rules: list[LicenseRule]) -> DataFrame:
    """Every match of a rule, and one row without ``label`` per document.

    ``row, doc`` (struct of the ``carried`` columns), ``n_words``, ``label``,
    ``fixed``, ``rank`` (place in the order of rules), ``start`` and ``end``
    (words from 0, the end exclusive).
    """
    # The rules are a fixed list of a few hundred rows: a bounded broadcast. The
    # empty keyword matches the empty first word that every document gets.
    table = docs.sparkSession.createDataFrame(
        [(r.label, r.fixed, i, *r.parts()) for i, r in enumerate(rules)] + [(None, False, -1, "", "", "")],
        "label string, fixed boolean, rank int, before string, keyword string, after string",
    )
    words = docs.select(
        F.struct(*carried).alias("doc"),
        F.monotonically_increasing_id().alias("row"),
        F.concat(F.array(F.lit("")), plain_words(F.col("text"))).alias("words"),
    )
    found = words.select("*", F.posexplode("words").alias("at", "keyword")).join(
        F.broadcast(table), "keyword"
    )
    first = F.greatest(F.col("at") - CONTEXT, F.lit(1))
    left = F.array_join(F.slice("words", first + 1, F.col("at") - first), " ")
    right = F.array_join(F.slice("words", F.col("at") + 2, F.lit(CONTEXT)), " ")
    context = found.select(
        "row",
        "doc",
        (F.size("words") - 1).cast("long").alias("n_words"),
        "label",
        "fixed",
        "rank",
        "at",
        F.when(F.col("at") > 0, F.concat(left, F.lit(" "))).alias("left"),
        F.when(F.col("at") > 0, F.concat(F.lit(" "), right, F.lit(" "))).alias("right"),
        F.concat(F.lit("(?:^| )("), "before", F.lit(")$")).alias("before"),
        F.concat(F.lit("^("), "after", F.lit(")(?= )")).alias("after"),
    )
    # A null side belongs to the row that every document keeps.
    fits = F.expr("left is null or (rank >= 0 and left rlike before and right rlike after)")
    count = lambda text: F.size(F.array_remove(F.split(text, " "), ""))
    earlier = count(F.expr("regexp_extract(left, before, 1)"))
    later = count(F.expr("regexp_extract(right, after, 1)"))
    start = F.col("at") - 1 - earlier
    return context.where(fits).select(
        "row",
        "doc",
        "n_words",
        "label",
        "fixed",
        "rank",
        start.cast("long").alias("start"),
        (F.col("at") + later).cast("long").alias("end"),
    )


def scan_licenses(
    docs: DataFrame, carried: list[str], rules: list[LicenseRule] | None = None
) -> DataFrame:
    """License statements of each document after suppression, one row per input row.

    ``doc`` (struct of the ``carried`` columns), ``n_words``, ``found`` (array of
    ``label, fixed, start, end``) and ``score`` from 0 to 1: near 1 if the text is
    little but a license statement or holds several. A null text has no words.
    """
    matched = detections(docs, carried, rules or standard_rules())
    # In this order, whatever contains a match, or equals it with a better rank,
    # stands before it.
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank")
    reach = F.max(F.when(F.col("label").isNotNull(), F.col("end"))).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = matched.withColumn("covered", F.coalesce(reach >= F.col("end"), F.lit(False)))
    shown = F.col("label").isNotNull() & (F.col("fixed") | ~F.col("covered"))
    grouped = marked.groupBy("row").agg(
        F.first("doc").alias("doc"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(shown, F.struct("start", "end", "label", "fixed")))).alias("found"),
        F.sum(F.when(shown & ~F.col("covered"), F.col("end") - F.col("start"))).alias("covered_words"),
    )
    share = F.coalesce(F.try_divide("covered_words", "n_words"), F.lit(0.0))
    score = F.when(F.size("found") > 0, F.least(F.lit(1.0), 0.5 + 0.1 * F.size("found") + share))
    return grouped.select("doc", "n_words", "found", F.coalesce(score, F.lit(0.0)).cast("double").alias("score"))
