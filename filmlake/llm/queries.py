"""Named queries: each applies one operator, with its production settings, to a full table in a data directory.

The tables are documents (doc_id, text, ...), labels (doc_id, toxic), pages (page_id, url, html) and embeddings
(vec_id, embedding, label). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    unhex,
)

from filmlake.llm import (
    best_fit,
    embedding_dedup,
    packing,
    pii,
    sentence_pieces,
    sharding,
    simhash,
    toxicity,
    warc,
    whitening,
)
from filmlake.llm.capture_index import build_capture_histories
from filmlake.llm.fixed_point import (
    lookup_by_length,
    count_and_deviation,
    to_fixed_point,
)
from filmlake.llm.neighbours import find_top_k_neighbours
from filmlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    is_thin,
    classify_urls,
    contains_any_word,
)
from filmlake.runtime import (
    run_in_parallel,
    materialize,
    scratch_path,
    repartition_if_needed,
)
from filmlake.sources.inputs import input_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Keywords that flag a page's text as gambling, pornography or spam.
UNWANTED_WORDS = (
    "adult bets betting casino gambling pills poker porn spam viagra xxx".split()
)
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS, FINGERPRINT_RADIUS = 3, 3
DUPLICATE_COSINE_THRESHOLD = 0.98
NEIGHBOURS, QUERY_ID_DIVISOR = 20, 20
SHARDS, ROW_OVERHEAD_BYTES = 24, 8
SEQUENCE_LIMITS = packing.SequenceLimits(
    tokens=4096, segments=256, loss_tokens=4096, cut_to_fill=True
)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
PAD_ID = 0
CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
)
# As the last pipeline stage, packing shares executor memory with idle workers from all earlier stages.
_LOW_MEMORY_OPTIONS = {"remembered_words": 80_000}
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BASE_PII_KINDS = "email", "ip", "card", "phone"
BEST_FIT_TOKENS = 2048
BEST_FIT_TOKENIZER = "byte_bpe_50k.json"
BEST_FIT_END_ID = 0
WHITENED_COMPONENTS = 32
# Scale (steps per unit) and zero point used to convert embeddings to fixed point for whitening.
FIXED_POINT_STEPS = 64
FIXED_POINT_ZERO = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, read the archives back, and return each record's digest, type and index position."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    history_columns = (
        "url_key",
        "timestamp",
        "index_position",
        "capture_number",
        "captures",
    )
    return build_capture_histories(archives).select(*record_columns, *history_columns)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences that `pack_documents` describes, with their token ids and chunk metadata."""
    tokenizer = _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack_in_place(
        docs,
        tokenizer,
        END_OF_DOCUMENT_ID,
        SEQUENCE_LIMITS,
        PAD_ID,
        **_LOW_MEMORY_OPTIONS,
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return one row per chunk, with its sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    placed = packing.pack_in_place(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_LIMITS)
    return placed.withColumn("ids_crc32", crc32("ids")).select(*CHUNK_COLUMNS)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for model evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.filter(~is_held_out(col("doc_id"))))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = _read_texts(spark, data_dir)
    score = toxicity.score(col("text"), train_toxicity_model(docs, data_dir))
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, their count, and whether they round-trip to the original text."""
    encoded = sentence_pieces.encode(
        _read_texts(spark, data_dir),
        _get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir),
    )
    return encoded.withColumn("n_ids", array_size("ids"))


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count, its connected component, and whether it is kept."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicates(
        embeddings, DUPLICATE_COSINE_THRESHOLD, label_column="label"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_top_k_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_DIVISOR == 0), NEIGHBOURS
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the matching rule, falling back to its path template.

    Templates are classified from page content: a page is labelled bad if it has thin content or contains an unwanted
    word. Pages without html are unlabelled.
    """
    is_bad = is_thin(col("html")) | contains_any_word(col("html"), UNWANTED_WORDS)
    return classify_urls(read_table(spark, data_dir, "pages"), is_bad, URL_RULES)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of nearly equal byte size. Identical texts share a shard.

    Null text is treated as empty. A text or group larger than the average shard size gets a dedicated shard.
    """
    text = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    assigned = sharding.assign_shards(docs, col("size"), col("digest"), shards=SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts and digest for the four base PII kinds, plus its spans of all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_spans(col("text")).alias("found")
    )
    return docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its connected component.

    Documents are linked when the Hamming distance between their fingerprints is at most 3.
    """
    clusters = simhash.near_duplicates(
        _read_texts(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        radius=FINGERPRINT_RADIUS,
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_whole_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Best-fit pack documents into 2,048-token sequences, splitting only longer ones, and return chunk placements."""
    tokenizer = _get_tokenizer_path(BEST_FIT_TOKENIZER, tokenizer_dir)
    chunks = best_fit.chunk_documents(
        _read_texts(spark, data_dir), tokenizer, BEST_FIT_END_ID, BEST_FIT_TOKENS
    )
    return best_fit.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), BEST_FIT_TOKENS
    ).pieces


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixed-point embedding's first 32 whitened coordinates, one per row, with fit metrics.

    ``explained`` is the component's explained variance ratio, and ``identity_error`` is how far the whitened vectors'
    covariance is from the identity. ``deviation`` is the vector's exact squared distance from the mean, times ``n``
    squared; null if it overflows a long. Each vector length is fitted separately, and entries that overflow a long are
    treated as infinite.
    """
    x = col("x")
    fixed_point = to_fixed_point(
        col("embedding"), FIXED_POINT_STEPS, FIXED_POINT_ZERO
    ).alias("x")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", fixed_point)
    vectors = materialize(vectors.filter(whitening.is_finite(x)))
    bases, (n, deviation) = run_in_parallel(
        spark,
        lambda: whitening.fit(vectors, WHITENED_COMPONENTS, "x"),
        lambda: count_and_deviation(vectors, x),
    )
    variance_ratios = {
        length: lit(basis.explained.tolist()) for length, basis in bases.items()
    }
    errors = {
        length: lit(error)
        for length, error in whitening.identity_errors(vectors, bases, "x").items()
    }
    with_metrics = vectors.select(
        "vec_id",
        n.alias("n"),
        deviation.alias("deviation"),
        whitening.whitened(spark, x, bases).alias("whitened"),
        lookup_by_length(x, variance_ratios, "array<double>").alias("explained"),
        lookup_by_length(x, errors, "double").alias("identity_error"),
    )
    exploded = with_metrics.select(
        "*", posexplode(arrays_zip("whitened", "explained")).alias("place", "one")
    )
    return exploded.selectExpr(
        "vec_id", "place + 1 AS component", "n", "deviation", "one.*", "identity_error"
    )
