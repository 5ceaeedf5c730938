"""A join of documents on the Jaccard similarity of their word n-grams, and the groups that its links form.

Overlaps come from a sparse matrix product: the incidence matrix of documents by n-grams times its transpose, taken
block by block. Three things keep the blocks few and small, and none of them loses a pair:

- Documents with equal sets are one row.
- Two sets that are similar enough differ in few n-grams, at most k for their sizes. Dealt by hash into more than k
  buckets, they must agree on a number of whole buckets. Most documents share fewer with all others together and drop out.
- For the rest it is known how many sets have each n-gram. In the order from rare to common, two similar sets share one of
  their first n-grams. Only documents that do, directly or through others, come into the same blocks, so a passage that
  many texts share does not bring them together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.components import connected_components
from cohortmart.llm.storage import discard, stored, stored_side

#: Limits for one side of a block: documents, and n-grams in all of them.
BLOCK_DOCUMENTS, BLOCK_NGRAMS = 1_000, 200_000
#: Columns of the incidence matrix that are multiplied at a time, and pairs that are added at a time.
COLUMNS, PAIRS = 4_096, 1_000_000
#: A column is sparse if at most one in so many sets has its n-gram.
SPARSE = 12
#: One more bucket than needed for so many n-grams in which similar sets can differ, so that they agree on several.
SPARE = 4
#: One side of a block. Its number has the band of sizes above and the slot in that band below this factor.
SIDES = 1 << 32
PACKED = "nodes array<long>, copies array<long>, sizes array<long>, ngrams binary, steps binary"


def similar_documents(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with `n_shingles`, `component_id` and `n_links`.

    A text's set has its distinct runs of `words` words, with A-Z lower-cased; a shorter text is one run. Rows are
    linked when their sets share at least `percent` % of their union. `component_id` is the smallest id that can be
    reached by links, `n_links` the number of other rows linked directly. Rows without words have no links. Repeated
    rows link with each other; rows with a NULL id take part, and a group of such rows only has a NULL `component_id`.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    described = stored(_describe(texts, words, percent), "described")
    sets = stored(described.select("id", "node", "n"), "sets")
    likely = _likely(texts, described, words)
    discard(described)
    classes = sets.where("n > 0").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    links = _links(likely, percent)
    discard(likely)
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    degrees = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    known = stored(classes.join(groups, "node", "left").join(degrees, "node", "left"), "classes")
    grouped = known.where("component is not null")
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    result = known.join(names, "component", "left").select(
        "node", F.coalesce("component_id", "first").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return sets.join(result, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _likely(texts: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """(node, copies, n, ngrams) for every set that agrees with others on as many buckets as similar sets must."""
    # One row for each set, so that a bucket found twice has two different sets. Where a row is repeated as a whole,
    # both copies stay; they only add buckets to look at.
    repeated = sets.where("n > 0").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    repeated = stored_side(repeated, "repeated")
    once = sets.where("n > 0").join(repeated, "node", "left").where("first is null or id = first")
    buckets = once.select("node", "id", "n", "copies", "need", F.explode("buckets").alias("bucket"))
    shared = stored_side(buckets.groupBy("bucket").count().where("count > 1").select("bucket"), "shared")
    agreeing = buckets.join(shared, "bucket").groupBy("node", "id", "n").agg(
        F.coalesce(F.first("copies"), F.lit(1)).alias("copies"), F.count("*").alias("shared"), F.first("need").alias("need"))
    chosen = stored_side(agreeing.where("shared >= need").select("node", F.col("id").alias("_id"), "n", "copies"), "chosen")
    ngrams = _with_ngrams(texts.join(chosen, F.col("id").eqNullSafe(F.col("_id"))).select("node", "copies", "n", "text"), words)
    # Where ids repeat, another row's text may have come along; each set is taken once.
    return stored(ngrams.groupBy("node").agg(*[F.first(c).alias(c) for c in ("copies", "n", "ngrams")]), "likely")


def _first_ngrams(sets: DataFrame, percent: int) -> DataFrame:
    """(node, ngram) for the n-grams, from rare to common, of which two similar sets share at least one."""
    entries = sets.select("node", "n", F.explode("ngrams").alias("ngram"))
    common = stored_side(entries.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1"), "common")
    shared = entries.join(common, "ngram").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "ngram"))).alias("shared"))
    # A similar set lacks so many of the n-grams at most. Those that no other set has come first.
    lacking = F.floor(F.col("n") * (100 - percent) / 100)
    left = (lacking + 1 - (F.col("n") - F.size("shared"))).cast("int")
    return shared.where(left > 0).select("node", F.explode(F.slice("shared", F.lit(1), left)["ngram"]).alias("ngram"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root, linked) for every set with links in a block: one that it hangs together with, and its linked rows."""
    first = stored(_first_ngrams(sets, percent), "first")
    lowest = stored_side(first.groupBy("ngram").agg(F.min("node").alias("low"), F.count("*").alias("sets")).where("sets > 1"), "lowest")
    near = first.join(lowest, "ngram").where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    groups = connected_components(near)
    discard(first)

    chosen = stored(groups.join(sets.select("node", "n"), "node"), "grouped")
    # Linked sets lie in the same band of sizes or in neighbouring ones, so no other blocks are made.
    band = F.floor(F.ln("n") / (1.001 * max(math.log(100 / percent), 0.01)))
    chosen = chosen.withColumn("band", band)
    slots = chosen.groupBy("component", "band").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).alias("slots"))
    slots = slots.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("band", "slots"))).alias("slots"))
    slot = F.pmod(F.xxhash64("node"), F.col("slots")[F.col("band")])
    chosen = chosen.join(slots, "component").withColumn("side", F.col("band") * SIDES + slot)
    ngrams = sets.drop("n").join(stored_side(chosen.select("node", "component", "side"), "sides"), "node")
    sides = ngrams.groupBy("component", "side").applyInPandas(_packed, f"component long, side long, {PACKED}")
    bands = F.array(*[F.floor(F.col("side") / SIDES) + i for i in (-1, 0, 1)])
    others = F.flatten(F.transform(F.filter(bands, lambda x: F.map_contains_key("slots", x)), lambda x: F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("slots")[x] - 1), lambda i: x * SIDES + i)))
    dealt = sides.join(slots, "component").withColumn("other", F.explode(others))
    dealt = dealt.withColumns({"row_block": F.least("side", "other"), "column_block": F.greatest("side", "other")})

    def multiply(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return _block_links(block, key[1] == key[2], percent)

    return stored(dealt.drop("slots", "other").groupBy("component", "row_block", "column_block").applyInPandas(
        multiply, "node long, root long, linked long"), "links")


def _packed(sets: pd.DataFrame) -> pd.DataFrame:
    """The sets of one side as one row: their n-grams once, and for each set the steps between its columns.

    Similar sets have most n-grams in common, so this is a small part of what the sets take, and it goes to many blocks.
    """
    sets = sets.sort_values("node")
    found, columns = np.unique(np.concatenate(sets["ngrams"].to_list()).view("uint64"), return_inverse=True)
    pack = zstandard.ZstdCompressor().compress
    return pd.DataFrame({
        "component": sets["component"].iloc[:1].array, "side": sets["side"].iloc[:1].array,
        "nodes": [sets["node"].to_numpy()], "copies": [sets["copies"].to_numpy()], "sizes": [[len(x) for x in sets["ngrams"]]],
        "ngrams": [found.tobytes()], "steps": [pack(np.diff(columns, prepend=0).astype("int32").tobytes())]})


def _unpacked(side: pd.Series) -> list[np.ndarray]:
    steps = np.frombuffer(zstandard.ZstdDecompressor().decompress(side["steps"]), dtype="int32")
    ngrams = np.frombuffer(side["ngrams"], dtype="uint64")[np.cumsum(steps, dtype="int64")]
    return np.split(ngrams, np.cumsum(side["sizes"])[:-1])


def _block_links(sides: pd.DataFrame, same: bool, percent: int) -> pd.DataFrame:
    """Links between the two sides of a block, or inside its only side."""
    sides = sides.sort_values("side")
    nodes, copies, sizes = (np.concatenate(sides[c].to_list()) for c in ("nodes", "copies", "sizes"))
    side = np.repeat(sides["side"].to_numpy(), [len(x) for x in sides["nodes"]])
    ngrams = [x for _, packed in sides.iterrows() for x in _unpacked(packed)]
    overlap = _overlaps(ngrams, sizes)
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = 100 * overlap.astype("float64") >= percent * union.astype("float64")
    np.fill_diagonal(linked, False)
    if not same:
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(nodes))
    while True:  # each takes the smallest root among its links; rows are in order of side and node
        least = np.minimum(root, np.where(linked, root[None, :], len(nodes)).min(axis=1, initial=len(nodes)))
        least = least[least]
        if (least == root).all():
            break
        root = least
    some = linked.any(axis=1)
    return pd.DataFrame({"node": nodes[some], "root": nodes[root[some]], "linked": (linked @ copies)[some]})


def _overlaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """The incidence matrix times its transpose, except for its diagonal: how many n-grams each two sets share.

    Columns with few entries add their pairs one by one, the others are multiplied as dense matrices.
    """
    n = len(sets)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), sizes)[np.argsort(columns, kind="stable")]
    starts = np.cumsum(counts) - counts
    overlap = np.zeros((n, n), dtype="float32")
    sparse = counts * SPARSE <= n
    for count in np.unique(counts[sparse & (counts > 1)]):
        entries = rows[starts[sparse & (counts == count)][:, None] + np.arange(count)]
        step = max(1, PAIRS // int(count) ** 2)
        for at in range(0, len(entries), step):
            some = entries[at:at + step]
            np.add.at(overlap.reshape(-1), (some[:, :, None] * n + some[:, None, :]).reshape(-1), np.float32(1))
    dense = np.flatnonzero(~sparse & (counts > 1))
    for at in range(0, len(dense), COLUMNS):
        some = dense[at:at + COLUMNS]
        part = np.zeros((n, len(some)), dtype="float32")
        for column, start, count in zip(range(len(some)), starts[some], counts[some]):
            part[rows[start:start + count], column] = 1
        overlap += part @ part.T
    return overlap


def _describe(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, node, n, buckets, need): a hash that names the set, its size, the hashes of its buckets and how many similar sets share."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(t, words) for t in batch["text"]]
            buckets = [bucket_hashes(s, percent) for s in sets]
            yield pd.DataFrame({
                "id": batch["id"].array, "node": [_name(s) for s in sets], "n": [len(s) for s in sets],
                "buckets": [b for b, _ in buckets], "need": [need for _, need in buckets]})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(describe, f"id {kind}, node long, n long, buckets array<long>, need long")


def _with_ngrams(texts: DataFrame, words: int) -> DataFrame:
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(t, words) for t in batch["text"]]
            batch = batch.drop(columns="text").assign(ngrams=[s.view("int64") for s in sets])
            yield batch[[_name(s) == node for s, node in zip(sets, batch["node"])]]

    return texts.mapInPandas(add, "node long, copies long, n long, ngrams array<long>")


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of words."""
    tokens = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not tokens:
        return np.empty(0, dtype="uint64")
    hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], dtype="uint64")
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, dtype="uint64")
    for i in range(width):
        runs = _mixed(runs ^ hashes[i:len(hashes) - width + 1 + i])
    return np.unique(runs)


def bucket_hashes(ngrams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The buckets of a set, for its own size class and for larger ones that hold sets similar to it.

    Also how many of them it has in common with any similar set, at least.
    """
    n, found, need = len(ngrams), [], []
    classes = size_classes(percent)
    for c, (low, high) in enumerate(classes):
        if n > high:
            continue
        if not n or n < low and low * percent > 100 * n:
            break
        most = (100 - percent) * 2 * high // (100 + percent)  # n-grams in which two similar sets can differ
        more = -(-most // SPARE)
        buckets = most + 1 + more
        at = ((ngrams >> np.uint64(32)) % np.uint64(buckets)).astype("int64")
        order = np.argsort(at, kind="stable")
        used, starts = np.unique(at[order], return_index=True)
        sums = np.add.reduceat(_mixed(ngrams)[order], starts)
        found.append(_mixed(sums ^ _mixed(used.astype("uint64") + np.uint64(c << 32))))
        empty = np.setdiff1d(np.arange(buckets), used).astype("uint64")
        if len(empty) > more:  # all that agree may be empty ones
            found.append(_mixed(empty + np.uint64(c << 32)))
        need.append(more + 1 - (len(empty) if len(empty) <= more else 0))
    return (np.concatenate(found) if found else np.empty(0, "uint64")).view("int64"), min(need, default=0)


@lru_cache
def size_classes(percent: int) -> list[tuple[int, int]]:
    """Ranges of set sizes, each half as wide as its start: about the fewest buckets for each set."""
    classes, low = [], 1
    while low < 1 << 40:
        high = low * 3 // 2
        classes.append((low, high))
        low = high + 1
    return classes


def _name(ngrams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finisher of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
