"""The corpus operators applied to the tables of a folder.

Each job takes a session and the folder of tables and returns one row per document,
page or piece with the figures that describe what its operator did.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (common_lines, exact_copies, filter_audit, hard_negatives, language_filter, main_text,
                           mixing, near_copies, packing, quality_model, quality_rules, token_files, web_archive)
from panelcast.llm.frames import saved

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and describe the records read back from them."""
    archives = web_archive.write_archives(_table(spark, tables_dir, "pages"))
    return web_archive.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_copies.near_groups(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from two thirds of the labels."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = quality_model.fit(quality_model.labelled_rows(documents, labels))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenised_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus's token ids to files and describe each document as read back."""
    files = token_files.write_tokens(_table(spark, tables_dir, "documents"), tokenizer_file())
    return token_files.read_tokens(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared lines each document loses, and a digest of what is left."""
    return common_lines.drop_common_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether it and its source pass the quality rules."""
    return quality_rules.judge(_table(spark, tables_dir, "documents")).select(
        "doc_id", "measures.*", "base_failed", "kept")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy that stays for each document."""
    return exact_copies.mark_copies(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the documents with source weights 1, 2, 3, 1, ... and describe the mixture as read back.

    ``taken`` is how many words of each document it has, ``positions`` when they come, from 0 to 1.
    """
    documents = _table(spark, tables_dir, "documents")
    plan = saved(mixing.schedule(documents, mixing.cycling_weights(documents)), "mixture-schedule")
    mixed = saved(mixing.in_order(documents, plan, compress=True), "mixture")
    times = mixed.groupBy(F.col("doc_id").alias("_mix_id"), "_mix_hash").agg(
        F.sort_array(F.collect_set("_mix_position")).alias("positions"))
    found = plan.join(times, F.col("doc_id").eqNullSafe(F.col("_mix_id")) & (F.col("content_hash") == F.col("_mix_hash")),
                      "left")
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "positions")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a filter learned from two thirds of the documents."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    languages = language_filter.fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), languages.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of the labels wrong on purpose."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = hard_negatives.summarised(_table(spark, tables_dir, "embeddings"), "vec_id", label, F.col("embedding"))
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove, alone and together, in every order and language."""
    judged = filter_audit.judged_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return filter_audit.audit(judged, "ABCDE")
