"""The inverted index: term frequencies per document and field."""

from __future__ import annotations

import math
import zlib
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    crc32,
    equal_null,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from filmlake.functions.arrays import bind
from filmlake.functions.text import terms
from filmlake.operators.keyed import pushdown_predicate

# Searchable fields and their ranking weights.
FIELD_WEIGHTS = {"name": 5, "overview": 4, "genres": 3, "country": 2, "language": 1}
WEIGHTS_WITH_STATUS = {
    "name": 6,
    "overview": 5,
    "genres": 4,
    "country": 3,
    "language": 2,
    "status": 1,
}
TERM_BUCKET = "term_bucket"

# Text size per shard. The minimum justifies a task's overhead; the maximum keeps the sort of its postings
# (about 20x the text size) in memory.
_LEAST_SHARD_BYTES = 2**19
_MOST_SHARD_BYTES = 12 * 2**20


def field_text(field: str) -> Column:
    """Return a document field as a single string, joining array elements with spaces."""
    return concat_ws(" ", field)


def _run_lengths(ordered: Column) -> Column:
    """Run-length encode a sorted array of terms as (term, frequency) structs."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            start = coalesce(get(run_ends, index - 1), lit(0))
            return struct(
                ordered[start].alias("term"), (end - start).alias("frequency")
            )

        return transform(run_ends, encode_run)

    def is_run_end(end: Column) -> Column:
        return ~equal_null(get(ordered, end - 1), get(ordered, end))

    return bind(F.filter(sequence(lit(1), size(ordered)), is_run_end), encode_runs)


def unpivot_field_texts(documents: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Unpivot ``fields`` into one (id, field, text) row per document and field."""
    texts = array(
        *(
            struct(lit(name).alias("field"), field_text(name).alias("text"))
            for name in fields
        )
    )
    return documents.select("id", inline(texts))


def build_postings_from_texts(texts: DataFrame) -> DataFrame:
    """Build postings from `unpivot_field_texts` output. Terms are counted within each row to avoid a shuffle."""
    term_frequencies = inline(bind(sort_array(terms("text")), _run_lengths))
    return texts.select("id", "field", term_frequencies).select(
        "term", "id", "field", "frequency"
    )


def build_postings(
    documents: DataFrame, fields: Iterable[str] = FIELD_WEIGHTS
) -> DataFrame:
    return build_postings_from_texts(unpivot_field_texts(documents, fields))


def shard_count(documents: DataFrame, fields: Collection[str]) -> int:
    """Return the number of shards needed for each task to sort and write the postings of its own documents."""
    text_bytes = (
        unpivot_field_texts(documents, fields)
        .agg(F.sum(octet_length("text")))
        .first()[0]
        or 1
    )
    parallelism = min(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _LEAST_SHARD_BYTES),
    )
    return max(parallelism, math.ceil(text_bytes / _MOST_SHARD_BYTES))


def shard_documents(
    documents: DataFrame, fields: Collection[str], num_shards: int
) -> DataFrame:
    """Select ``id`` and ``fields``, hash-partitioned by id into ``num_shards`` partitions."""
    return documents.select(*dict.fromkeys(["id", *fields])).repartition(
        num_shards, xxhash64("id")
    )


def term_bucket(num_buckets: int) -> Column:
    return crc32("term") % num_buckets


def term_filter(search_terms: list[str] | None, num_buckets: int | None) -> Column:
    """Build a `pushdown_predicate` on the term column, with partition pruning if the postings are bucketed."""
    if search_terms is None or not num_buckets:
        return pushdown_predicate("term", search_terms)
    bucket_ids = sorted(
        {zlib.crc32(term.encode()) % num_buckets for term in search_terms}
    )
    return pushdown_predicate(TERM_BUCKET, bucket_ids) & pushdown_predicate(
        "term", search_terms
    )


def build_vocabulary(postings: DataFrame) -> DataFrame:
    """Compute the document frequency and total occurrences per field and term."""
    counts = count("*").alias("document_count"), F.sum("frequency").alias("occurrences")
    return postings.groupBy("field", "term").agg(*counts)


def with_posting_counts(documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Add each document's posting count and total term occurrences."""
    counts = postings.groupBy("id").agg(
        count("*").alias("posting_count"), F.sum("frequency").alias("term_count")
    )
    return documents.join(counts, "id", "left").fillna(
        0, ["posting_count", "term_count"]
    )
