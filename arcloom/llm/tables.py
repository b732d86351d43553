"""Corpus tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

``documents (doc_id, text, lang, ...)``, ``labels (doc_id, quality, ...)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and
``conversations (conv_id, turn, role, text)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.sources import files

# Holdout split: one third of the documents, whose labels must not be used for training.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(files.escape_glob(f"{data_dir}/{table_name}.parquet"))
