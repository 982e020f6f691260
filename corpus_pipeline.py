"""From raw documents to packed training sequences.

Each stage gets what its predecessor kept and returns the same columns; the
last one returns the place of every piece of text in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volscope.llm import jobs, packing
from volscope.llm.exact_copies import drop_copies
from volscope.llm.near_copies import drop_near_copies
from volscope.llm.quality_rules import judge_quality
from volscope.llm.secrets import redact_secrets
from volscope.llm.store import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules and read like trusted text."""
    verdicts = judge_quality(docs, jobs.trusted_texts(spark, sf_dir, docs))
    return docs.join(verdicts.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return drop_near_copies(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, each with its place in a sequence."""
    return packing.packed(packing.pieces(docs, jobs.tokenizer(jobs.WORD_BPE), jobs.END_ID))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder; what each returns is
    written before the next one starts."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
