"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory that
contains ``documents`` and ``labels``. All stages but the last return a subset of ``docs``.
"""

import json
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from estate_analytics.llm.near_duplicates import drop_near_duplicates
from estate_analytics.llm.packing import pack_sequences
from estate_analytics.llm.quality import drop_low_quality
from estate_analytics.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    fit_corpus_toxicity_model,
    build_training_pieces,
)
from estate_analytics.llm.toxicity import drop_toxic
from estate_analytics.sources import files
from estate_analytics.sources.scratch import make_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or anomalous."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, keeping null and empty texts.

    The model is fitted on all labelled documents in the corpus, since those dropped by earlier
    stages are still useful training data.
    """
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates, choosing the smallest id.

    Null, empty and blank texts form one group. Sharing an id does not make documents duplicates,
    and null ids sort last.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return one row per training sequence, with its token ids.

    A null or empty text yields only the end token, and a long text spans several sequences.
    Duplicate rows and rows with a null id are packed like any others.
    """
    return pack_sequences(build_training_pieces(docs), capacity=SEQUENCE_TOKENS)


INPUTS = ("documents", "labels")
STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each stage's output as Parquet under ``target``.

    A rerun on the same target skips stages that already completed for the same input files. Output
    is never overwritten: a recomputed stage is written to ``<stage>-2`` and so on. Without a
    ``target``, output goes to a new directory under the session's shared directory.
    """
    target = target or make_temp_path(spark, "corpus")
    fingerprints = [
        files.fingerprint(spark, f"{sf_dir}/{name}.parquet") for name in INPUTS
    ]
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{target}/_finished/{name}_{'_'.join(fingerprints)}.json"
        if not files.exists(spark, marker_path):
            candidate_dirs = chain(
                [name], (f"{name}-{attempt}" for attempt in count(2))
            )
            stage_dir = next(
                d for d in candidate_dirs if not files.exists(spark, f"{target}/{d}")
            )
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{target}/{stage_dir}")
            files.create_text(
                spark, marker_path, json.dumps([stage_dir, result.schema.jsonValue()])
            )
        stage_dir, schema = json.loads(files.read_text(spark, marker_path))
        docs = spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{target}/{stage_dir}"
        )
    return docs
