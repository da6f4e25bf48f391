"""Pipeline from raw documents to training sequences: toxicity filtering, near-deduplication, PII redaction, packing.

Each stage takes the session, the previous stage's output and the data directory. Stages require ``doc_id`` and
``text``, and all but the last preserve their input columns, whatever their names. Text is never truncated, null text
is treated as empty, and empty input produces empty output. If the session has not configured its batch sizes, the
stages lower them to suit full-length documents.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, length, lit

from filmlake.llm import pii, queries, simhash, toxicity
from filmlake.llm.tasks import use_small_text_batches
from filmlake.runtime import IterationResults, scratch_path

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Does not deduplicate."""
    use_small_text_batches(spark)
    model = queries.train_toxicity_model(
        queries.read_table(spark, sf_dir, "documents"), sf_dir
    )
    return docs.filter(toxicity.score(col("text"), model) < queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each connected cluster of SimHash near-duplicates."""
    use_small_text_batches(spark)
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.FINGERPRINT_RADIUS
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and adjust ``n_chars``, if present, by the change in length. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return pii.redact(docs)
    text_length = coalesce(length("text"), lit(0))
    redacted = pii.redact(docs.withColumn("n_chars", col("n_chars") - text_length))
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, sequences_dir: str | None = None
) -> DataFrame:
    """Write the training sequences and return each chunk's position in them. Duplicate rows are packed separately.

    ``sequences_dir`` must not exist yet. It defaults to a new ``sequences-...`` directory in the shared scratch space.
    """
    use_small_text_batches(spark)
    sequences = queries.build_training_sequences(docs)
    output_dir = sequences_dir or scratch_path(spark, "sequences")
    sequences.write.parquet(output_dir)
    log.info("The training sequences are in %s", output_dir)
    saved_sequences = spark.read.schema(sequences.schema).parquet(output_dir)
    return saved_sequences.select("sequence_id", inline("pieces")).select(
        *queries.CHUNK_COLUMNS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, sequences_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoints = IterationResults()
    for _, stage in STAGES:
        options = {"sequences_dir": sequences_dir} if stage is pack else {}
        docs = checkpoints.replace(stage(spark, docs, sf_dir, **options))
    return docs
