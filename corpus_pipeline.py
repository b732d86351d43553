"""Filter, deduplicate, decontaminate and pack raw documents into training sequences.

See ``arcloom.llm.stages`` for a description of each stage and how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.llm import stages

STAGES = [
    ("quality", stages.keep_good),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, STAGES, sf_dir)
