"""Base class for streaming jobs with a single checkpoint and exactly-once table commits."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arcloom.sources import files
from arcloom.sources.incremental import TableSet
from arcloom.sources.scratch import save, temporary_tables


class StreamJob(ABC):
    """Incrementally update ``tables`` from a stream, resuming if restarted on the same directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID and the tables
    skip IDs they have already committed, so no rows are lost or duplicated. No job sets a
    watermark, because late rows must be processed regardless of their delay.
    """

    output_mode = "append"

    def __init__(self, tables: TableSet) -> None:
        self.tables = tables

    def starting_rows(self) -> dict[str, DataFrame]:
        """Return each table's initial rows, committed before the first micro-batch."""
        return {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may keep state in the checkpoint."""
        return stream

    @abstractmethod
    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to append to each table for one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on ``stream``, with a trigger such as ``processingTime="1 minute"``."""
        self.tables.commit(0, **self.starting_rows())
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        checkpoint = f"{self.tables.folder}/checkpoint"
        return writer.foreachBatch(self._commit).start(checkpointLocation=checkpoint)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.tables.spark
        # Commit 0 is reserved for the initial rows.
        commit_id = batch_id + 1
        with temporary_tables(spark):
            # Evaluate the batch even if already committed, or the state store misses its updates.
            path = save(batch).folder.path
            if commit_id >= self.tables.next_batch():
                # Read back in the main session: the stream's session disables AQE and its skew handling.
                staged_batch = spark.read.schema(batch.schema).parquet(
                    files.escape_glob(path)
                )
                self.tables.commit(commit_id, **self.changes(staged_batch))
