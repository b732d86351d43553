"""Predefined reports, each applying one operator to a full table in a data directory.

Texts and token ids are reported as digests so that runs are easy to compare. Call the operators
directly to get the full texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.llm import warc
from arcloom.llm.chat import ChatTemplate, format_reply_trees, masked_texts
from arcloom.llm.decontamination import find_contamination
from arcloom.llm.exact import find_exact_duplicates
from arcloom.llm.jaccard import cluster_by_similarity
from arcloom.llm.language import fit_languages
from arcloom.llm.packing import pack_documents
from arcloom.llm.quality import QualityModel, fit_quality
from arcloom.llm.repeats import remove_duplicate_substrings
from arcloom.llm.replies import turns_to_messages
from arcloom.llm.runtime import store_from_wide_rows
from arcloom.llm.tables import IS_HELD_OUT, read_corpus_table
from arcloom.llm.templates import extract_main_text
from arcloom.plans.inputs import resolve_output_folder

MIN_QUALITY = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate text is removed per document, with a digest of the remainder."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    report = deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return store_from_wide_rows(report).rows


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return cluster_by_similarity(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark items, and which items they match."""
    report = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs``, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return fit_quality(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. ``held_out`` rows show how well the model generalises."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_model(spark, docs, data_dir).score(spark)
    scored = docs.select(
        "doc_id", F.expr(f"{IS_HELD_OUT} AS held_out"), score.alias("score")
    )
    return scored.selectExpr("*", f"int(score >= {MIN_QUALITY}) AS predicted")


def exact_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which exact duplicate is kept. Reruns with the same ``output`` read only new files."""
    duplicates = find_exact_duplicates(
        spark, f"{data_dir}/documents.parquet", resolve_output_folder(spark, output)
    )
    return duplicates.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)``, then hash the re-parsed turns and loss-mask text."""
    parsed = format_reply_trees(turns_to_messages(turns), template).select(
        "conv_id",
        template.turns_of(F.col("formatted")).alias("turns"),
        F.array_join(masked_texts(), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines}, ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and number of language switches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labelled = fit_languages(docs.filter(f"NOT {IS_HELD_OUT}")).label(docs)
    return labelled.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang AS lang_pred",
        "score",
        "bigint(greatest(size(segments) - 1, 0)) AS n_switches",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to ``output`` as WARC files, then read back each record's metadata."""
    folder = resolve_output_folder(spark, output)
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    records = warc.read_pages(
        spark,
        folder,
        payload_bytes="bigint(length(payload))",
        payload_digest="sha1(payload)",
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece with its token ids and their checksum.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the local directory ``$TOKENIZER_DIR``.
    """
    path = (
        tokenizer_path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    return pack_documents(docs, path, END_OF_DOCUMENT_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packed_pieces(docs, tokenizer_path).drop("ids")
