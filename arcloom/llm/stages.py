"""Pipeline stages that turn raw documents into training sequences.

A stage takes ``(spark, docs, data_dir)``. A filtering stage returns a subset of the rows of
``docs``, unchanged and with all columns preserved regardless of their names. Null text is treated
as empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.llm.decontamination import find_contamination
from arcloom.llm.exact import find_exact_duplicates, select_with_locator
from arcloom.llm.jaccard import cluster_near_duplicates
from arcloom.llm.queries import MIN_QUALITY, packed_pieces, quality_model
from arcloom.llm.runtime import (
    shuffle_cleanup,
    join_stored_table,
    release_executor_heaps,
    store,
)
from arcloom.llm.tables import read_corpus_table
from arcloom.sources import files
from arcloom.sources.scratch import get_application_folder, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_heap_release(stage: Stage) -> Stage:
    """Decorate a stage to first release the executor heap left over from earlier stages."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        release_executor_heaps(spark)
        return stage(spark, docs, data_dir)

    return wrapper


@_with_heap_release
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without labels, all are retained.

    Each row is evaluated on its text alone, even if its id is null or duplicated.
    """
    return docs.filter(quality_model(spark, docs, data_dir).score(spark) >= MIN_QUALITY)


@_with_heap_release
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id, even among identical rows."""
    # The streaming query reads from files and identifies each row by its file and row position.
    table = store(
        docs.select("doc_id", F.col("text").cast("string"), _other_columns_struct(docs))
    )
    state_dir = f"{get_application_folder(spark)}/{files.unique_name('copies')}"
    duplicates_df = find_exact_duplicates(spark, table.folder.path, state_dir)
    dropped_rows = store(duplicates_df.filter("NOT kept").select("row", "file"))
    deduped_df = join_stored_table(
        select_with_locator(table.rows, "*"), dropped_rows, ["row", "file"], "left_anti"
    )
    return deduped_df.select("doc_id", "text", "others.*").select(
        *_quote_identifiers(docs.columns)
    )


@_with_heap_release
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Ties on id are broken by the text that sorts first. All rows with a null id are retained.
    """
    clusters_df = cluster_near_duplicates(docs).filter("doc_id IS NOT NULL")
    duplicate_ids = store(
        clusters_df.groupBy("doc_id", F.expr("doc_id = class_id AS leads"))
        .count()
        .filter("count > 1 OR NOT leads"),
        n_tied="count_if(leads)",
    )
    packed_df = _pack_doc_struct(docs)
    deduped_df = join_stored_table(packed_df, duplicate_ids, "doc_id", "left_anti")
    if duplicate_ids["n_tied"]:
        tied_groups = packed_df.join(
            duplicate_ids.rows.filter("leads"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduped_df = deduped_df.unionByName(
            tied_groups.agg(F.expr("min_by(doc, coalesce(doc.text, '')) AS doc"))
        )
    return deduped_df.select("doc.*")


@_with_heap_release
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item.

    Each row is evaluated on its text alone, even if its id is null or duplicated.
    """
    # Identify each row throughout the search by a composite key of its id and text hash.
    keyed_df = _pack_doc_struct(docs).selectExpr(
        "concat_ws(' ', doc_id, xxhash64(doc.text)) AS doc_id", "doc"
    )
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    report_df = find_contamination(keyed_df.select("doc_id", "doc.text"), benchmark_df)
    contaminated_ids = store(report_df.filter("n_hit > 0").select("doc_id").distinct())
    return join_stored_table(keyed_df, contaminated_ids, "doc_id", "left_anti").select(
        "doc.*"
    )


@_with_heap_release
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the packed chunks with their ids."""
    return packed_pieces(docs)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run ``stages`` on the ``documents`` table. Each reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, data_dir, "documents")
    previous_output = None
    for name, stage in stages:
        output = files.ManagedFolder(spark, f"{get_application_folder(spark)}/{name}")
        with temporary_tables(spark), shuffle_cleanup(spark):
            stage(spark, docs, data_dir).write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(files.escape_glob(output.path))
        previous_output = output
    return docs


def _pack_doc_struct(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, doc)``, nesting the full row in ``doc`` to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))


def _other_columns_struct(docs: DataFrame) -> Column:
    other_cols = _quote_identifiers(
        [name for name in docs.columns if name not in ("doc_id", "text")]
    )
    # Parquet does not support empty structs.
    return F.struct(*other_cols or [F.lit(0)]).alias("others")


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]
