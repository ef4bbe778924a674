"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target size, and so each of its documents a number of copies
that is rarely whole. The whole part is taken as it is. The rest is the chance of one
more copy, and the cube method turns chances into decisions: it moves them together,
along directions that leave the expected words and documents of the source as they
are, until only a few documents are open. For those the best choice is taken.
"""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.columns import BLANKS
from mercato.llm.ranking import ranked
from mercato.llm.tables import staged

BLOCK = 10_000  # documents of a source settled in one group
OPEN = 300  # documents whose chances move together
LANDED = 12  # documents of a source decided last, by trying all choices
DRAWS = 20  # further draws for a source that ends too far from its target
CLOSE = 0.0001  # distance from it that is near enough, as a share of the source


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target``, and ``rank`` in the order of sources, to a table ``source, source_size, docs``.

    Sources in code-point order, null last, take the ``weights`` in turn. Targets are
    in proportion to them and add up to ``share`` times all sizes, but none exceeds
    ``most`` times its source; what is left over goes to the other sources.
    """
    if share > most:
        raise ValueError("the mix cannot hold more than every source at its most")
    order = ranked(sources, F.asc_nulls_last("source"))
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    weighted = staged(
        order.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)), "source-weights"
    )
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    most_words = F.col("source_size") * most
    level, full = 0.0, -1
    while True:
        # Words per unit of weight once the sources above their most are filled.
        above = most_words < level * F.col("weight")
        done = weighted.agg(
            F.count_if(above), F.sum(F.when(above, most_words)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if done[0] == full:
            break
        full, level = done[0], (share * total - (done[1] or 0)) / (done[2] or 1)
    return weighted.withColumn("target", F.least(most_words, level * F.col("weight"))).drop("weight")


def direction(sizes: np.ndarray) -> np.ndarray | None:
    """A direction that keeps the expected number of documents and of words, if there is one.

    It moves the first document that can move at all, and the others make up for it.
    """
    ones = np.ones(len(sizes))
    basis: list[np.ndarray] = []
    for constraint in (ones, sizes / max(1, int(sizes.max()))):
        for b in basis:
            constraint = constraint - (constraint * b).sum() * b
        norm = np.sqrt((constraint * constraint).sum())
        if norm > 1e-7:
            basis.append(constraint / norm)
    free = ones - sum(b * b for b in basis)
    one = int((free > 1e-9).argmax())
    if free[one] <= 1e-9:
        return None
    step = -sum(b[one] * b for b in basis)
    step[one] += 1
    return np.where(abs(step) > 1e-12, step, 0.0)


def landed(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The choice among a few documents that comes nearest to the expected words, then documents."""
    choices = np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes)) & 1
    off = lambda amounts: abs(choices @ amounts - (chances * amounts).sum()).round(6)
    return choices[np.lexsort((off(np.ones(len(sizes))), off(sizes)))[0]]


def settled(chances: np.ndarray, sizes: np.ndarray, random: Random, land: bool) -> np.ndarray:
    """Move ``chances`` to 0 or 1, in the order given.

    Some hundred documents move together; what stays open joins the next ones. In the
    end at most two are open, or with ``land`` none.
    """
    chances = chances.copy()
    open_docs = np.zeros(0, np.int64)
    for first in range(0, len(sizes), OPEN):
        open_docs = np.append(open_docs, np.arange(first, min(first + OPEN, len(sizes))))
        few = LANDED if land and first + OPEN >= len(sizes) else 0
        while len(open_docs) > few and (step := direction(sizes[open_docs])) is not None:
            p = chances[open_docs]
            with np.errstate(divide="ignore", invalid="ignore"):
                room_up = np.where(step > 0, (1 - p) / step, np.where(step < 0, -p / step, np.inf))
                room_down = np.where(step > 0, p / step, np.where(step < 0, (p - 1) / step, np.inf))
            up, down = room_up.min(), room_down.min()
            # Either way with the odds that keep every chance as it was on average.
            forward = random.random() * (up + down) < down
            p = p + step * (up if forward else -down)
            bound = (room_up if forward else room_down).argmin()
            p[bound] = float((step[bound] > 0) == forward)
            p = np.where(p < 1e-9, 0.0, np.where(p > 1 - 1e-9, 1.0, p))
            chances[open_docs] = p
            open_docs = open_docs[(p > 0) & (p < 1)]
    if land:
        chances[open_docs] = landed(chances[open_docs], sizes[open_docs])
    return chances


def settle(rows: DataFrame, seed: int) -> DataFrame:
    """Settle ``chance`` in blocks of each source. Sources with a single block have none open after it.

    Long documents go first: the many others make up for them, and the last are short.
    If a document is too long for the others to make up for, the draw may end far from
    the expected words; then it is repeated and the best one counts.
    """

    def one_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("mark", "ascending")])
        chances, sizes = (block[c].combine_chunks().to_numpy() for c in ("chance", "size"))
        random = Random(f"{seed} {key[0].as_py()} {key[1].as_py()} {block.num_rows}")
        land = block["blocks"][0].as_py() == 1
        off = lambda found: abs(((found - chances) * sizes).sum())
        found = settled(chances, sizes, random, land)
        for _ in range(DRAWS):
            if land and off(found) > CLOSE * sizes.sum():
                found = min(found, settled(chances, sizes, random, land), key=off)
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(found))

    dealt = rows.withColumn("block", F.pmod("mark", "blocks"))
    return dealt.groupBy("rank", "block").applyInArrow(one_block, dealt.schema).drop("block")


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """How often to take each document so that sources come near their targets.

    One row per input row: ``doc_id, source, size`` (words between white space),
    ``source_size, target`` (of its source), ``copies`` and ``taken`` (words taken with
    repeats). :func:`source_targets` explains the other arguments. A document is taken
    at most ``most`` times. The draw depends on ``seed``, ids and texts alone, so reruns
    agree. A null text has no words; null sources form one source; repeated rows count
    each; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(BLANKS.replace("[", "[^"))), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("mark"))
    sized = staged(sized, "document-sizes")
    sources = staged(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), "source-sizes"
    )
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "of_source")
    joined = sized.join(staged(targets, "source-targets"), F.col("source").eqNullSafe(F.col("of_source")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    blocks = lambda n: F.ceil(n / BLOCK).cast("long")
    rows = joined.select(
        *["doc_id", "source", "size", "mark", "source_size", "target", "rank"],
        F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("chance"),
        blocks(F.col("docs")).alias("blocks"),
    )
    settled_rows, still_open = rows.where("chance = 0"), rows.where("chance > 0")
    while not still_open.isEmpty():
        moved = staged(settle(still_open, seed), "moved-chances")
        settled_rows = settled_rows.unionByName(moved.where("chance in (0, 1)"))
        # Every block leaves two documents open at most.
        still_open = moved.where("chance > 0 and chance < 1").withColumn("blocks", blocks(2 * F.col("blocks")))
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return settled_rows.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
