"""One function `(spark, tables_folder)` per training-data job. Each reads whole tables and returns its full result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.llm import chat, fingerprints, quality_classifier, quality_rules
from cohortmart.llm.line_dedup import drop_common_lines
from cohortmart.llm.main_text import extract_main_text, train_block_classifier
from cohortmart.llm.mixing import mix, source_targets
from cohortmart.llm.ngram_join import similar_documents
from cohortmart.llm.packing import cut_documents, pack
from cohortmart.llm.repetition import collapse_runs
from cohortmart.llm.source_divergence import source_divergence
from cohortmart.llm.storage import new_folder
from cohortmart.llm.text import word_count
from cohortmart.llm.tokens import count_tokens
from cohortmart.llm.warc import read_archives, write_archives

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
TOKEN_LIMIT = 512
#: Sources by name weigh so much in turn; the mix has 150% of all words and at most twice a source's own.
WEIGHTS, MIX_SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences of at most 1024 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    pieces = pack(cut_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_TEXT), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file()).select(
        "doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because ten or more documents have them, and a digest of the rest."""
    kept = drop_common_lines(read(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(whole_text(), 256).alias("kept_sha256"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document, and whether it passes the base policy and the full one."""
    ledger = quality_rules.rule_ledger(read(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("length_and_repetition")).alias("base_failed"),
        quality_rules.passes("prose").alias("kept"), "failed_rules")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes of each document so that the sources meet their target sizes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    mixed = mix(docs, source_targets(sizes, WEIGHTS, MIX_SHARE, MOST_COPIES))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "part")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and lists what the archives hold, each payload checked against its digest."""
    archives = new_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), archives, date="2020-01-01T00:00:00Z")
    kind = read(spark, folder, "pages").schema["page_id"].dataType

    def page(column: str):
        return F.nullif(F.regexp_extract(column, "<urn:page:(.*)>", 1), F.lit("")).cast(kind)

    return read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and describes what can be read back from the result."""
    formatted = chat.format_conversations(conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")), tokenizer_file())

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"], batch["loss_spans"]):
                turns, learned = chat.parse(text), chat.learned_text(text, spans)
                rows.append((len(turns), _sha256("".join(f"{role}\n{content}\n" for role, content in turns)),
                             len(learned), _sha256(learned), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            ids, tokens = batch["conv_id"].reset_index(drop=True), batch["n_tokens"].reset_index(drop=True)
            yield pd.concat([ids, pd.DataFrame(rows, columns=names), tokens], axis=1)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans", "n_tokens").mapInPandas(describe, (
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint_pairs(versions: DataFrame) -> DataFrame:
    """Fingerprints of `text` and `edited_text` in each row, and how alike they are.

    `near_edited` compares the text with its edited version, `near_next` with the next document. `own` and `next_own` have the sentence
    digests of the text and of the next document.
    """
    pairs = versions.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        "own", fingerprints.sentence_digests(F.col("edited_text")).alias("edited"), F.col("next_own").alias("next"))
    pairs = pairs.withColumns({f"{k}_sketch": fingerprints.sketch(F.col(k)) for k in ("own", "edited", "next")})
    for other in ("edited", "next"):
        pairs = fingerprints.with_difference(pairs, "own", other, f"{other}_difference")
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("own_sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        *[fingerprints.likeness(F.col(f"{other}_difference"), F.col("own"), F.col(other)).alias(f"near_{other}")
          for other in ("edited", "next")])


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their runs of three words, directly or through others."""
    return similar_documents(read(spark, folder, "documents").select("doc_id", "text"), words=3, percent=90)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """How often the texts of (doc_id, text) repeat themselves: all runs, the one with most periods, and the text without repeats."""
    found = collapse_runs(docs)
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, pair by pair, and the words typical of each source."""
    return source_divergence(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without menus, adverts and whatever else surrounds it."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_classifier(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
