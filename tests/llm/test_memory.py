"""Tests for limiting the memory usage of executors and their Python workers."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from arcloom.llm import packing, stages
from arcloom.llm.queries import repeated_passages
from arcloom.llm.tokens import borrowed_encoder
from arcloom.sources.tasks import prepare_python_tasks
from tests.llm.support import make_documents_df, generate_text
from tests.support.spark import settings


def make_chunk_group(n_chunks):
    rows = [
        {"doc_id": n, "ids": bytes([n % 256]) * 4096} for n in reversed(range(n_chunks))
    ]
    return pa.Table.from_pylist(
        [row | {"start": 0, "doc_tokens": 1024, "pack": 0} for row in rows]
    )


def count_batches_per_text_scan(spark, description):
    """Yield the batch count of each ``text`` column scan in jobs with the given description."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution in as_java(status_store.executionsList()):
        if execution.description() != description:
            continue
        plan = status_store.planGraph(execution.executionId())
        metrics = as_java(
            status_store.executionMetrics(execution.executionId()).toSeq()
        )
        metric_values = {pair._1(): pair._2() for pair in metrics}
        nodes = {node.id(): node for node in as_java(plan.allNodes())}
        for edge in as_java(plan.edges()):
            if "text#" in nodes[edge.fromId()].desc():
                for metric in as_java(nodes[edge.toId()].metrics()):
                    if metric.name() == "number of input batches":
                        yield int(metric_values[metric.accumulatorId()])


def test_pack_group_releases_idle_encoder():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    with borrowed_encoder(tokenizer_json) as encoder_before:
        pass

    packing._pack_group(1024, 0.005, make_chunk_group(1))

    with borrowed_encoder(tokenizer_json) as encoder_after:
        assert encoder_after is not encoder_before


def test_pack_group_returns_small_batches():
    group = make_chunk_group(1000)

    packed = packing._pack_group(1024, 0.005, group)

    assert max(batch.nbytes for batch in packed.to_batches()) < 1 << 19
    assert packed["ids"].to_pylist() == group["ids"].to_pylist()[::-1]


def test_stage_triggers_full_jvm_gc(spark):
    java = spark.sparkContext._jvm.java
    referent = java.lang.Object()
    strong_ref = java.util.concurrent.atomic.AtomicReference(referent)
    weak_ref = java.lang.ref.WeakReference(referent)
    spark.sparkContext._gateway.detach(referent)
    # An object that survives a full GC can only be freed by another full GC.
    java.lang.System.gc()
    java.lang.Thread.sleep(1500)
    strong_ref.set(None)

    stages.pack(spark, make_documents_df(spark, [(1, "a b")]), "")

    assert weak_ref.get() is None


@pytest.mark.parametrize(
    ("own", "n_batches"),
    [({}, 10), ({"spark.sql.parquet.columnarReaderBatchSize": "320"}, 2)],
)
def test_repeated_passages_reads_small_batches_unless_overridden(
    spark, tmp_path, own, n_batches
):
    rows = [(doc_id, generate_text(doc_id // 2, 100)) for doc_id in range(640)]
    make_documents_df(spark, rows, partitions=1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    prepare_python_tasks(spark)
    original_conf = spark.conf.getAll

    spark.sparkContext.setJobDescription(str(tmp_path))
    try:
        with settings(spark, own):
            report = repeated_passages(spark, str(tmp_path)).collect()
    finally:
        spark.sparkContext.setJobDescription(None)

    assert list(count_batches_per_text_scan(spark, str(tmp_path))) == [n_batches] * 3
    assert {row.doc_id: row.n_removed for row in report} == {
        n: len(text) for n, text in rows
    }
    assert spark.conf.getAll == original_conf
