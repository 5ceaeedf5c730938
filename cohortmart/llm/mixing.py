"""Mixing of sources to target sizes: how often each document is repeated.

Each source has a rate, its target over its size, so each of its documents is due that many copies: a whole part that
all get, and a fraction. Pivotal rounding turns the fractions into 0 or 1. It takes two documents, moves words from
one's fraction to the other's in a random direction until one of them is 0 or 1, and goes on with the other. The
source's total stays as it is, and on average each document gets exactly what it is due.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.llm.storage import stored, stored_side

#: Documents of a source, or leftovers of its blocks, whose fractions one task rounds together.
BLOCK = 5_000

FRACTION = "source {}, item long, luck long, size double, fraction double, blocks long"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """`sizes` (source, source_size) with `target`: `share` times all words, shared by weight.

    Weights go to the sources by code point, NULL last, and start again when they run out. A target stops at `most`
    times its source's size; what is over goes to the others by weight. Takes one row per source and sorts them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    ranked = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights)))
    # A source is capped when its size per weight is small. With sources in that order the first ones are capped, and
    # the words that the others share follow from running sums.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    limit = F.col("source_size") * float(most)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    stepped = ranked.withColumns({"place": F.row_number().over(order), "rate": left / weight_left})
    fits = F.col("rate") * F.col("weight") < limit
    rate = F.min(F.when(fits, F.struct("place", "rate"))).over(everything)["rate"]
    capped = rate.isNull() | (F.col("place") < F.min(F.when(fits, F.col("place"))).over(everything))
    target = F.when(capped, limit).otherwise(rate * F.col("weight"))
    return stepped.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
        seed: int = 0) -> DataFrame:
    """`docs` with `source_size`, `target`, `copies` (whole ones), `part` and `taken` (words).

    One document per source may be left with a fraction at the end. It is taken in part: its first `part` words, so
    each source meets its target to the word. `taken` is copies * size + part. NULL is a source like any other;
    documents without words get no copy. The outcome depends on the rows and `seed` only, not on their order.
    """
    own = [c for c in docs.columns if c not in ("source_size", "target", "copies", "part", "taken")]
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    due = docs.select(*own).join(targets, F.col(source_col).eqNullSafe(F.col("_source")))
    due = stored(due.withColumns({
        "_rate": F.when(F.col(size_col) > 0, F.col("target") / F.col("source_size")).otherwise(0.0),
        "_item": F.monotonically_increasing_id(),
    }), "due")
    fractions = due.select(
        F.col("_source").alias("source"), F.col("_item").alias("item"),
        F.xxhash64(F.lit(seed), id_col, size_col).alias("luck"), F.col(size_col).cast("double").alias("size"),
        (F.col("_rate") - F.floor("_rate")).alias("fraction"),
    )
    rounded = round_fractions(fractions.where("fraction > 0"), seed).select(F.col("item").alias("_item"), "fraction")
    fraction = F.coalesce("fraction", F.lit(0.0))
    copies = (F.floor("_rate") + F.floor(fraction)).cast("long")
    part = F.when(fraction < 1, F.round(fraction * F.col(size_col))).otherwise(0).cast("long")
    return due.join(rounded, "_item", "left").select(
        *own, "source_size", "target", copies.alias("copies"), part.alias("part"),
        (copies * F.col(size_col) + part).cast("long").alias("taken"))


def round_fractions(fractions: DataFrame, seed: int) -> DataFrame:
    """Rounds (source, item, luck, size, fraction) to 0 or 1, up to one fraction for each source.

    A tree for each source: tasks round blocks of it, then blocks of what those left over. A source is settled once
    one block has held all that it had left, however many other sources there are.
    """
    settled, level = [], 0
    while True:
        counts = fractions.groupBy(F.col("source").alias("_source")).count().where(F.col("count") > BLOCK)
        large = stored_side(counts.select("_source", F.ceil(F.col("count") / BLOCK).alias("_blocks")), "large-sources")
        dealt = fractions.join(large, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            *fractions.columns, F.coalesce("_blocks", F.lit(1)).alias("blocks"))
        rounded = stored(_round_blocks(dealt, [seed, level]), "rounded")
        goes_on = (F.col("blocks") > 1) & (F.col("fraction") > 0) & (F.col("fraction") < 1)
        settled.append(rounded.where(~goes_on).drop("blocks"))
        if large.isEmpty():
            return reduce(DataFrame.unionAll, settled)
        fractions, level = rounded.where(goes_on).drop("blocks"), level + 1


def _round_blocks(fractions: DataFrame, seed: list[int]) -> DataFrame:
    """Rounds each source in as many tasks as its `blocks` say."""

    def round_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["luck", "size", "item"])
        random = np.random.default_rng([*seed, int(key[1])])
        block["fraction"] = pivotal(block["fraction"].to_numpy(), block["size"].to_numpy(), random)
        return block[["source", "item", "luck", "size", "fraction", "blocks"]]

    dealt = fractions.withColumn("block", F.pmod("luck", "blocks"))
    kind = fractions.schema["source"].dataType.simpleString()
    return dealt.groupBy("source", "block").applyInPandas(round_block, FRACTION.format(kind))


def pivotal(fractions: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The fractions with all but one rounded to 0 or 1; the sum of fraction * size stays the same."""
    result, luck, open_at = fractions.copy(), random.random(len(fractions)), 0
    for k in range(1, len(result)):
        a, b = result[open_at], result[k]
        up = min((1 - a) * sizes[open_at], b * sizes[k])  # words that can move from k to open_at
        down = min(a * sizes[open_at], (1 - b) * sizes[k])
        if luck[k] * (up + down) < down:
            if up == b * sizes[k]:
                result[open_at], result[k] = a + up / sizes[open_at], 0.0
            else:
                result[open_at], result[k], open_at = 1.0, b - up / sizes[k], k
        elif down == a * sizes[open_at]:
            result[open_at], result[k], open_at = 0.0, b + down / sizes[k], k
        else:
            result[open_at], result[k] = a - down / sizes[open_at], 1.0
    return result.clip(0.0, 1.0)
