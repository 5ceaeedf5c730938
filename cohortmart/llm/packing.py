"""Packing of tokenized documents into training sequences of fixed length by the sum-of-squares rule.

An open sequence with room for g more tokens belongs to gap g. Each piece goes where it makes the sum over all gaps
of the squared number of open sequences smallest. That keeps the gaps varied, so later pieces find one that fits. As long
pieces come first and short ones fill what they leave, a new sequence starts only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.storage import stored
from cohortmart.llm.tokens import ByteLevelBpe

#: Pieces, or half-filled sequences, that one task packs together.
BLOCK = 20_000

PIECE = "piece int, start long, length long, ids_crc32 long"
PLACED = "item long, bin long, offset long, fill long"


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per piece of each tokenized document: id, piece, start, length and CRC-32 of its ids.

    `end_id` follows each document's ids. Documents beyond `capacity` are cut so that only the first piece is shorter.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteLevelBpe(definition.value)
        for docs in batches:
            rows = []
            for row, text in enumerate(docs["_text"]):
                ids = np.append(bpe.encode(text or ""), np.uint32(end_id)).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            at, *columns = np.array(rows, dtype="int64").reshape(-1, 5).T
            yield pd.DataFrame({"_id": docs["_id"].iloc[at].array}
                               | dict(zip(("piece", "start", "length", "ids_crc32"), columns)))

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInPandas(cut, f"_id {kind}, {PIECE}")
    return pieces.withColumnRenamed("_id", id_col)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, their place in sequences of at most `capacity` tokens.

    Pieces are dealt at random into blocks of about `BLOCK`, each packed by one task. Sequences that others may still
    fit into are packed again as if they were pieces, in ever fewer blocks, so at the end no two sequences would fit
    into one. Lengths must lie between 1 and `capacity`. An empty table gives an empty result; repeated rows each get a
    place of their own. Existing columns of the two names are replaced.
    """
    numbered = pieces.drop("sequence_id", "offset").withColumn("_item", F.monotonically_increasing_id())
    pieces = stored(numbered, "pieces")  # from here on the numbers stay as they are
    items = pieces.select(F.col("_item").alias("item"), F.col(length_col).cast("long").alias("size"))
    places, level, n_items = None, 0, items.count()
    while True:
        blocks = max(1, -(-n_items // BLOCK))
        packed = stored(_pack_blocks(items, blocks, level, capacity), "packed")
        if places is None:
            places = packed
        else:
            moved = packed.select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("offset").alias("shift"))
            places = places.join(moved, "bin", "left").select(
                "item", F.coalesce("into", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
        # Two sequences fit into one only if one of them is at most half full, and a block leaves at most one like that.
        # Each needs one partner at most, and the emptiest of the others are the best ones.
        sequences = packed.where("offset = 0").select(F.col("bin").alias("item"), F.col("fill").alias("size"))
        n_items = 2 * sequences.where(F.col("size") * 2 <= capacity).count() if blocks > 1 else 0
        if n_items == 0:
            break
        items = sequences.orderBy("size", "item").limit(n_items)
        level += 1
    places = places.select(F.col("item").alias("_item"), F.col("bin").alias("sequence_id"), "offset")
    return pieces.join(places, "_item").drop("_item")


def _pack_blocks(items: DataFrame, blocks: int, level: int, capacity: int) -> DataFrame:
    """Packs each block in a task of its own. Bin numbers hold the level, the block and the bin in it."""

    def pack_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "item"], ascending=[False, True])
        bins, offsets, fills = sum_of_squares(block["size"].to_numpy(), capacity)
        return pd.DataFrame({
            "item": block["item"], "bin": (level << 58) + (int(key[0]) << 20) + bins, "offset": offsets, "fill": fills[bins]})

    dealt = items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(pack_block, PLACED)


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each size, placed in the given order, and the fill of each bin."""
    n_open = np.zeros(capacity + 1, dtype="int64")  # by gap
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, fills = np.empty(len(sizes), "int64"), np.empty(len(sizes), "int64"), []
    for k, size in enumerate(sizes.tolist()):
        gaps = size + np.flatnonzero(n_open[size:capacity])
        if len(gaps):
            # Half the change in the sum of squares when a sequence moves from gap g to g - size; at 0 it is full.
            change = n_open[gaps - size] - n_open[gaps] + np.where(gaps > size, 1.0, 0.5)
            gap = int(gaps[change.argmin()])
            at = open_bins[gap].pop()
            n_open[gap] -= 1
        else:
            gap, at = capacity, len(fills)
            fills.append(0)
        bins[k], offsets[k] = at, fills[at]
        fills[at] += size
        if gap > size:
            open_bins[gap - size].append(at)
            n_open[gap - size] += 1
    return bins, offsets, np.array(fills, dtype="int64")
