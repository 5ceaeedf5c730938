"""How the sources of a language differ in the words that they use.

Each source's share of a term, in whole billionths so that all arithmetic is exact, is compared with that of every other
source and with the whole language. A language can have very many terms, but most are rare and their counts repeat from
source to source. So the vocabulary is put in an order that brings equal counts together, and each source's column of
counts is run-length encoded. Two sources are compared over the boundaries of their runs: the divergence of one term, times
the length of the stretch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.llm.storage import stored

#: Counts (vocabulary rows times sources) that one task orders and encodes at a time.
BLOCK_COUNTS = 4_000_000
#: A-Z become a-z, other ASCII characters but letters become blanks; all other letters stay.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for documents with `lang`, `source` and `text`.

    A language's vocabulary has its terms, runs of letters with A-Z lower-cased, found in at least `min_documents` documents. With p
    the share of a term in a source and q the share it is compared with, both smoothed by one occurrence for each term, the divergence
    of the term is (p - q)² / q, rounded down.

    - Part `pair` compares a source with every other `item` of its language: the sum over the vocabulary, 0 if that is empty.
    - Part `term` has the terms `item` that a source uses more than its language does, up to rank `top_terms`.

    `rank` runs from 1 by value, largest first, then by item. NULL in any column reads as ''; sources without terms take part; a
    repeated row is a document of its own; an empty table gives no rows. Other columns are left out.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = docs.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    entries = F.sort_array(F.collect_list(F.struct("source", "n")))  # one for each source at most
    vocabulary = stored(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("everywhere"), entries.alias("counts")).where(F.col("docs") >= min_documents), "vocabulary")
    columns = stored(vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("terms")), "columns")
    groups = stored(_groups(docs, columns), "groups")
    return _ranked(_pairs(columns, groups), "pair").unionByName(
        _ranked(_typical_terms(vocabulary, groups), "term").where(F.col("rank") <= top_terms))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term in a batch, by language and source."""
    for batch in batches:
        for (lang, source), texts in batch.groupby(["lang", "source"])["text"]:
            found, documents = Counter(), Counter()
            for text in texts:
                terms = text.encode().translate(TERM_BYTES).split()
                found.update(terms)
                documents.update(set(terms))
            if found:
                yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in found],
                                    "n": list(found.values()), "docs": [documents[t] for t in found]})


def _groups(docs: DataFrame, columns: DataFrame) -> DataFrame:
    """Every (lang, source) with its `total` of occurrences, and the `lang_total` and number of `terms` of its language."""
    used = columns.select("lang", F.explode("counts").alias("entry"), "terms").groupBy(
        "lang", F.col("entry.source").alias("source")).agg(F.sum(F.col("entry.n") * F.col("terms")).alias("total"))
    terms = columns.groupBy("lang").agg(F.sum("terms").alias("terms"), F.count("*").alias("rows"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "rows"])
    language = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources"))
    blocks = F.ceil(F.greatest(F.lit(1), F.col("rows") * F.col("sources")) / BLOCK_COUNTS)
    return groups.join(language, "lang").select("lang", "source", "total", "lang_total", "terms", blocks.alias("blocks"))


def _pairs(columns: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, summed over blocks of its vocabulary."""
    blocks = groups.select("lang", "blocks").distinct()
    dealt = columns.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("counts"), "blocks").alias("block"), "terms",
        F.col("counts.source").alias("sources"), F.col("counts.n").alias("n"))
    sides = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", "total", "terms")
    found = dealt.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInPandas(
        _compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _compare(key: tuple, rows: pd.DataFrame, sides: pd.DataFrame) -> pd.DataFrame:
    sides = sides.sort_values("source")
    names = sides["source"].to_numpy()
    counts = np.zeros((len(names), len(rows)), dtype="int64")
    if len(rows):
        at = np.repeat(np.arange(len(rows)), rows["n"].map(len))
        counts[np.searchsorted(names, np.concatenate(rows["sources"].to_list())), at] = np.concatenate(rows["n"].to_list())
        order = np.lexsort(counts[np.argsort(counts.sum(axis=1), kind="stable")])  # by the largest source first
        counts, place = counts[:, order], np.append(0, np.cumsum(rows["terms"].to_numpy()[order]))
    runs = []
    for column, total, terms in zip(counts, sides["total"], sides["terms"]):
        starts = np.flatnonzero(np.append(True, column[1:] != column[:-1])[:len(column)])
        runs.append((starts, _share(column[starts], total + terms)))
    found = []
    for i, (a, p) in enumerate(runs):
        for j, (b, q) in enumerate(runs[:i]):
            cuts = np.union1d(a, b)
            left, right = p[np.searchsorted(a, cuts, side="right") - 1], q[np.searchsorted(b, cuts, side="right") - 1]
            length = np.diff(place[np.append(cuts, counts.shape[1])]) if len(cuts) else cuts
            square = (left - right) ** 2
            found.append((key[0], names[i], names[j], int((square // right * length).sum())))
            found.append((key[0], names[j], names[i], int((square // left * length).sum())))
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def _share(n: np.ndarray, total: int) -> np.ndarray:
    """1 + 10^9 (n + 1) / total, rounded down; by long division, as the product can exceed 64 bits."""
    share, rest = np.zeros_like(n), n + 1
    for _ in range(3 if len(n) else 0):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _typical_terms(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does."""
    used = vocabulary.select("lang", F.col("term").alias("item"), "everywhere", F.explode("counts").alias("entry"))
    used = used.select("lang", "item", "everywhere", "entry.source", "entry.n").join(groups, ["lang", "source"])

    def share(n: str, total: str) -> Column:
        """The same as `_share`."""
        result, rest, total = F.lit(0).cast("long"), F.col(n) + 1, F.col(total) + F.col("terms")
        for _ in range(3):
            result, rest = result * 1000 + F.call_function("div", rest * 1000, total), rest * 1000 % total
        return result + 1

    shares = used.select("lang", "source", "item", share("n", "total").alias("p"), share("everywhere", "lang_total").alias("q"))
    return shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
