"""Incremental Parquet tables with atomic batch commits, for restartable jobs.

Commits are manifest-based: a batch writes its rows to new folders (parts), then writes a small
JSON manifest listing the parts of each table. An interrupted batch has no manifest, so it can
safely be rerun. Nothing is overwritten or deleted. Only one writer is supported at a time.

Compaction is tiered: when a tier is full, its parts are merged into one part in the next tier.
This keeps both the number of parts and the write amplification logarithmic.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arcloom.operators.batches import filter_by_keys
from arcloom.operators.keyed import Merge
from arcloom.sources import files

# A tier with this many parts is compacted into one part before a new part is added.
MAX_PARTS = 8


class Table(NamedTuple):
    """A table's schema and merge strategy. Without ``merge``, batches are appended.

    Parts are sorted by ``order``, so that selective key lookups can skip most of the data.
    """

    schema: str
    merge: Merge | None = None
    order: tuple[str, ...] = ()


class TableSet:
    """A set of tables in one folder. Each batch is committed atomically across all of them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Table],
        max_parts: int = MAX_PARTS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._max_parts = max_parts
        self._known: dict | None = None

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if no batch has been committed."""
        return self._latest()["batch"] + 1

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table as of the latest commit, unaffected by later batches."""
        return self._merged(
            name, self._scan(name, self._latest()["parts"].get(name, []))
        )

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``. Other rows are dropped before any merge or shuffle."""
        parts = self._latest()["parts"].get(name, [])
        df = self._scan(name, parts)
        return self._merged(name, filter_by_keys(df, keys) if parts else df)

    def commit(self, batch: int, **new_rows: DataFrame) -> None:
        """Add rows to the named tables. Idempotent: an already committed batch is skipped."""
        latest = self._latest()
        if batch <= latest["batch"]:
            return

        def compact_and_append(name: str) -> list[str]:
            old_parts = latest["parts"].get(name, [])
            return [
                *self._compacted(name, old_parts),
                self._write(name, new_rows[name], tier=0),
            ]

        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(compact_and_append), name
                )
                for name in new_rows
            }
        parts = latest["parts"] | {
            name: future.result() for name, future in futures.items()
        }
        manifest = {"batch": batch, "parts": parts}
        files.write_text(
            self.spark, self._commit_path(batch), json.dumps(manifest, indent=4)
        )
        self._known = manifest

    def append(self, **new_rows: DataFrame) -> None:
        """Add rows to the named tables as the next batch."""
        self.commit(self.next_batch(), **new_rows)

    def _scan(self, name: str, parts: list[str]) -> DataFrame:
        paths = [files.escape_glob(f"{self.folder}/{part}") for part in parts]
        return self.spark.read.schema(self._tables[name].schema).parquet(*paths)

    def _merged(self, name: str, df: DataFrame) -> DataFrame:
        merge = self._tables[name].merge
        return merge(df) if merge else df

    def _compacted(self, name: str, parts: list[str]) -> list[str]:
        """Compact full tiers. Parts are in descending tier order, so only the last can be full."""
        max_parts = self._max_parts
        sort_cols = self._tables[name].order
        while len(parts) >= max_parts and _get_tier(parts[-max_parts]) == _get_tier(
            parts[-1]
        ):
            df = self._merged(name, self._scan(name, parts[-max_parts:]))
            partitioned = (
                df.repartitionByRange(*sort_cols) if sort_cols else df.hint("rebalance")
            )
            parts = [
                *parts[:-max_parts],
                self._write(name, partitioned, _get_tier(parts[-1]) + 1),
            ]
        return parts

    def _write(self, name: str, df: DataFrame, tier: int) -> str:
        part = f"{name}/{files.unique_name(f'tier{tier}')}"
        table = self._tables[name]
        df = df.select(*StructType.fromDDL(table.schema).names)
        if table.order:
            df = df.sortWithinPartitions(*table.order)
        df.write.parquet(f"{self.folder}/{part}")
        return part

    def _commit_path(self, batch: int) -> str:
        return f"{self.folder}/commits/{batch:020d}.json"

    def _latest(self) -> dict:
        if not self._known or files.exists(
            self.spark, self._commit_path(self._known["batch"] + 1)
        ):
            self._known = self._find_latest()
        return self._known

    def _find_latest(self) -> dict:
        folder = f"{self.folder}/commits"
        entries = (
            files.list_files(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )
        commits = [entry for entry in entries if entry.name.endswith(".json")]
        if not commits:
            return {"batch": -1, "parts": {}}
        return json.loads(
            files.read_bytes(self.spark, commits[-1].path, commits[-1].size)
        )


def _get_tier(part: str) -> int:
    match = re.search(r"/tier(\d+)-", part)
    return int(match[1]) if match else 0
