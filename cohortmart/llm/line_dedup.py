"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.text import let, lower_ascii, strip_blanks


def drop_common_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every line removed that occurs in at least `min_documents` documents.

    Lines compare by their normal form: blanks stripped at both ends, A-Z lower-cased. Lines without any other
    character always stay. Adds `n_lines` (before removal) and `n_dropped`, replacing columns of these names.

    Each row counts as one document, also where rows or ids repeat. A NULL text counts as one empty line and stays
    NULL. An empty table gives an empty result. Hashes of 96 bits stand for the lines, so only they are shuffled;
    the count combines before its shuffle, and a very common line costs one row per task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.col(id_col).alias("_id"), F.hash(text).alias("_text")]
    keys = F.transform(F.split(lower_ascii(text), "\n", -1), _line_key)
    common = (
        docs.select(F.explode(F.array_distinct(keys)).alias("_key"))
        .where("_key is not null")
        .groupBy("_key.long", "_key.short")
        .count()
        .where(F.col("count") >= min_documents)
        .drop("count")
    )
    positions = (
        docs.select(*row, F.posexplode(keys).alias("_at", "_key"))
        .where("_key is not null")
        .select("_id", "_text", "_at", "_key.long", "_key.short")
        .join(common, ["long", "short"])
        .groupBy("_id", "_text")
        .agg(F.sort_array(F.collect_set("_at")).alias("_dropped"))
    )
    # Repeated ids with different texts stay apart by the text's hash; equal rows share one set of positions.
    plain = docs.select(F.struct("*").alias("_doc"), *row)
    found = plain.join(
        positions.withColumnsRenamed({"_id": "_id2", "_text": "_text2"}),
        F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_text") == F.col("_text2")),
        "left",
    )
    lines = F.split(F.coalesce(F.col("_doc").getField(text_col), F.lit("")), "\n", -1)
    kept = F.when(F.col("_dropped").isNull(), F.col("_doc").getField(text_col)).otherwise(
        let(lines, lambda x: F.array_join(_without(x, F.col("_dropped")), "\n"))
    )
    outcome = found.select(
        "_doc", kept.alias("_kept"), F.size(lines).cast("long").alias("_n"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("_n_dropped"),
    )
    return outcome.select(
        *[F.col("_kept" if c == text_col else f"_doc.`{c}`").alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.col("_n").alias("n_lines"), F.when(F.col("_n_dropped") < 0, 0).otherwise(F.col("_n_dropped")).alias("n_dropped"),
    )


def _line_key(line: Column) -> Column:
    return let(
        strip_blanks(line),
        lambda x: F.when(x != "", F.struct(F.xxhash64(x).alias("long"), F.hash(x).alias("short"))),
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped positions: one slice for each gap, so the work is linear in the lines."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.transform(
        F.concat(F.array(F.lit(-1)), dropped),
        lambda before, i: F.slice(lines, before + 2, F.get(ends, i) - before - 1),
    ))
