"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and processes the
full output of the previous stage. All but the last preserve the ``documents`` schema. With
``--stages-dir`` each stage's output is persisted, so an interrupted run can resume.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from indicator_mart.llm import (
    line_dedup,
    near_dedup,
    packing,
    quality,
    queries,
    secret_scan,
)
from indicator_mart.session import build_session
from indicator_mart.sources.releases import Target
from indicator_mart.sources.scratch import materialize_job_result, scratch_scope

# Executor heaps stay fully grown after the earlier stages, leaving less memory for Python workers.
WORD_CACHE_BYTES = 16 * 1024 * 1024


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.quality_network(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return _update_char_counts(line_dedup.delete_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with redaction markers. No documents are dropped."""
    return _update_char_counts(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence."""
    return packing.pack(queries.token_pieces_with_checksums(docs, WORD_CACHE_BYTES))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = queries.read_table(spark, sf_dir, "documents")
        *cleaning_stages, (_, final_stage) = STAGES
        for name, stage in cleaning_stages:
            docs = materialize_job_result(
                spark, partial(stage, spark, docs, sf_dir), name
            )
        return final_stage(spark, docs, sf_dir)

    return materialize_job_result(spark, run_stages, "packed-corpus")


def resume(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like ``run``, but publish each stage under ``stages_dir`` and skip completed stages.

    An interrupted stage is not published, so it is rerun. ``stages_dir`` is only valid for one
    version of one corpus; use a new folder whenever the documents or labels change.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        target = Target(spark, f"{stages_dir}/{name}")
        if not target.releases():
            with scratch_scope(spark):
                target.publish("rows", stage(spark, docs, sf_dir))
        docs = target.current().read("rows")
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    parser.add_argument(
        "--stages-dir", help="where to keep each stage's output and resume from"
    )
    options = parser.parse_args()
    job = partial(resume, stages_dir=options.stages_dir) if options.stages_dir else run
    packing.assemble_sequences(job(build_session(), options.data_dir)).write.parquet(
        options.output_dir
    )
