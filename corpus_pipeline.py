"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result is written before the next one starts, so
a failed run repeats one stage only. `run` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.llm import jobs, quality_classifier
from cohortmart.llm.line_dedup import drop_common_lines
from cohortmart.llm.mixing import mix, source_targets
from cohortmart.llm.ngram_join import similar_documents
from cohortmart.llm.packing import cut_documents, pack
from cohortmart.llm.storage import stored, stored_side
from cohortmart.llm.text import word_count, words_of


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, finds more likely good than not."""
    scored = quality_classifier.score(docs, quality_classifier.train(docs, jobs.read(spark, folder, "labels")))
    return scored.where("score >= 0.5").select(docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; `n_chars` follows the text."""
    kept = drop_common_lines(docs, min_documents=10)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of its runs of five words."""
    groups = similar_documents(docs, words=5, percent=80)
    copies = stored_side(groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"), "copies")
    left = docs.join(copies, "doc_id", "left_anti")
    repeated = stored_side(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = left.join(repeated, "doc_id", "left_anti")
    return once.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for: one row per copy.

    A copy in part, at most one for each source, has the document's first words, set apart by single spaces.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    mixed = mix(sized, source_targets(sizes, jobs.WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES))
    taken = mixed.where("taken > 0").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_id"), "copies", "part")
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies") + (F.col("part") > 0).cast("long"))))
    text = F.when(F.col("_copy") <= F.col("copies"), F.col("text")).otherwise(
        F.array_join(F.slice(words_of(F.col("text")), 1, F.col("part").cast("int")), " "))
    return rows.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All texts as token pieces with their places in training sequences."""
    pieces = cut_documents(docs, jobs.tokenizer_file(), jobs.SEQUENCE_TOKENS, jobs.END_OF_TEXT)
    return pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_texts),
    ("common lines", remove_common_lines),
    ("near copies", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
