"""Document quality rules whose thresholds follow the corpus.

Instead of fixed cutoffs, each language and source gets its own limits from
quantile sketches of its documents' features. The sketches merge: a source with
few documents in a language is judged by the merged sketch of the language.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.columns import blank_words, let, window_hashes, word_hashes
from mercato.llm.tables import staged

WINDOW = 5  # words in a window looked for again in the same text
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words in repeated windows
SYMBOLS = r"[#*$%&|<>]"

SIGNS = r"[^\p{L}\p{N}_\s]"  # neither letters, digits nor white space

# Each feature's limits lie so many spreads below and above the median, but no nearer
# than the least and no farther than the greatest distance. The spread above the median
# is measured below it, and the other way round: junk on one side hardly moves the other
# while it is less than half of a source.
LIMITS = {
    "sign_share": (None, 15.0, 0.05, 0.3),
    "word_length": (8.0, 12.0, 0.3, 1.1),
    "line_words": (6.0, 5.0, 1.5, 5.0),
}
OWN_WEIGHT = 200  # documents with which a source counts as much as all of its language


def repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice among ``windows``.

    Sorting the windows' hashes brings equal ones together; each repeated window
    then covers the words up to the next one's start, or all of its own. Texts
    without equal windows skip the sort.
    """

    def covered(places: Column) -> Column:
        gaps = F.transform(
            places,
            lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)),
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def again(ordered: Column) -> Column:
        equal = lambda p, i: F.coalesce(
            F.get(ordered, i - 1)["hash"] == p["hash"], F.lit(False)
        ) | F.coalesce(F.get(ordered, i + 1)["hash"] == p["hash"], F.lit(False))
        places = F.filter(ordered, equal)
        return let(F.array_sort(F.transform(places, lambda p: p["at"])), covered)

    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), let(F.array_sort(pairs), again)
    ).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Counts and features of whole texts, beside ``carried`` columns in struct ``doc``.

    Keeping the input columns in a struct lets them have any names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.struct(*carried).alias("doc"),
        F.struct("lang", "source").alias("group"),
        let(
            blank_words(text),
            lambda words: F.struct(
                F.size(words).cast("long").alias("words"),
                F.length(F.array_join(words, "")).cast("long").alias("chars"),
                let(word_hashes(words), lambda h: window_hashes(h, WINDOW)).alias("windows"),
            ),
        ).alias("c"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("symbols"),
        F.regexp_count(text, F.lit(SIGNS)).alias("signs"),
        lines.alias("lines"),
    )
    equal = F.size("lines") - F.size(F.array_distinct("lines"))
    summed = counted.select(
        "doc",
        "group",
        F.col("c.words").alias("n_words"),
        F.col("c.chars").alias("word_chars"),
        F.col("symbols").alias("n_symbols"),
        equal.cast("long").alias("n_dup_lines"),
        repeated_words(F.col("c.windows")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "signs",
    )
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return summed.select(
        "*",
        failed.alias("base_failed"),
        share("signs", "word_chars").alias("sign_share"),
        # On a logarithmic scale, so that half and double are equally far away.
        F.log1p(share("word_chars", "n_words")).alias("word_length"),
        F.log1p(share("n_words", "n_lines")).alias("line_words"),
    )


def thresholds(rows: DataFrame) -> DataFrame:
    """Limits per language and source from mergeable quantile sketches.

    ``rows`` holds ``lang, source`` and the features. Every document enters its pair's
    sketch; pairs are then merged per language. A pair's quantiles are drawn towards
    those of its language, the more so the fewer documents it has. One small row per pair.
    """
    names = list(LIMITS)
    pairs = staged(
        rows.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in names]
        ),
        "quality-sketches",
    )
    languages = pairs.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(c).alias(f"all_{c}") for c in names]
    )

    def quantile(name: str, part: float) -> Column:
        own, common = (F.kll_sketch_get_quantile_double(c, F.lit(part)) for c in (F.col(name), F.col(f"all_{name}")))
        return (F.col("n") * own + OWN_WEIGHT * common) / (F.col("n") + OWN_WEIGHT)

    def limits(name: str) -> list[Column]:
        below, above, least, greatest = LIMITS[name]
        low, middle, high = (quantile(name, part) for part in (0.1, 0.5, 0.9))
        distance = lambda spread: F.least(F.greatest(spread, F.lit(least)), F.lit(greatest))
        lowest = middle - distance(below * (high - middle)) if below else F.lit(None).cast("double")
        return [lowest.alias(f"least_{name}"), (middle + distance(above * (middle - low))).alias(f"most_{name}")]

    joined = pairs.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    return joined.select(
        F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), *chain.from_iterable(map(limits, names))
    )


def judged(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every row, with its columns in struct ``doc``.

    ``carried`` names the columns to keep, all by default.

    A text fails at once with fewer than ten words or over a fifth of its words
    in repeated windows. Others are kept if all features lie within the limits of
    their language and source, which are learnt from such texts alone. A null text counts as empty and fails; null
    languages or sources form groups of their own; repeated rows are judged
    alike; an empty table gives no rows.
    """
    rows = staged(measured(docs, carried or docs.columns), "quality-features")
    features = rows.where("not base_failed").select("group.lang", "group.source", *LIMITS)
    limits = staged(thresholds(features), "quality-thresholds")
    joined = rows.join(
        limits,
        F.col("group.lang").eqNullSafe(F.col("for_lang"))
        & F.col("group.source").eqNullSafe(F.col("for_source")),
        "left",
    )
    inside = [F.coalesce(F.col(c) >= F.col(f"least_{c}"), F.lit(True)) & (F.col(c) <= F.col(f"most_{c}")) for c in LIMITS]
    within = reduce(lambda a, b: a & b, inside)
    return joined.select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & within).alias("kept"),
    )


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(docs).where("kept").select("doc.*")
