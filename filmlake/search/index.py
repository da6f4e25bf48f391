"""Persistent search index: documents, postings, terms and soft-deleted ids, committed atomically."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, isnotnull, lit

from filmlake import schemas
from filmlake.operators.keyed import (
    SMALL_KEY_SET_SIZE,
    estimated_bytes,
    collect_pushdown_values,
    pushdown_predicate,
    semi_join,
)
from filmlake.operators.sieve import bloom_semi_join, prefilter_by_key
from filmlake.runtime import run_in_parallel, materialize
from filmlake.search.postings import (
    FIELD_WEIGHTS,
    TERM_BUCKET,
    unpivot_field_texts,
    term_filter,
    shard_documents,
    build_postings_from_texts,
    build_postings,
    shard_count,
    term_bucket,
)
from filmlake.sources.editions import (
    BUCKETS,
    Transaction,
    TableSetVersion,
    Layout,
    Partitioning,
)
from filmlake.sources.table import TableSet

DOCUMENTS = "search_documents"
POSTINGS = "search_postings"
TERMS = "search_terms"
DELETED_IDS = "deleted_ids"

# Each bucket stores the id of every document with a term in that bucket, so more buckets increase the index size.
_TERM_BUCKETS = 8
# Keep row groups small so that a shard spans a few of them. The Bloom filter skips row groups with no matching
# documents when fetching a page of results.
_DOCUMENT_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.block.row.count.limit": 25_000,
    "parquet.bloom.filter.expected.ndv#id": 25_000,
}
# Parquet uses dictionary encoding only while the dictionary is small and if it saves space on the first page.
# Higher limits keep the document ids in postings from falling back to plain encoding.
_POSTING_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 32 * 2**20,
    "parquet.page.size": 8 * 2**20,
    "parquet.page.row.count.limit": 200_000,
    "parquet.block.row.count.limit": 2_000_000,
}
_TERM_PARTITIONING = Partitioning(
    TERM_BUCKET, lambda metadata: term_bucket(metadata[BUCKETS])
)
_LAYOUTS = {
    DOCUMENTS: Layout(
        schemas.DOCUMENTS,
        "id",
        sorted_by="id",
        parquet_options=_DOCUMENT_PARQUET_OPTIONS,
    ),
    POSTINGS: Layout(
        schemas.POSTINGS,
        "id",
        sorted_by="term",
        partitioning=_TERM_PARTITIONING,
        parquet_options=_POSTING_PARQUET_OPTIONS,
    ),
    TERMS: Layout("term string"),
    DELETED_IDS: Layout("id string", "id"),
}


def indexed_fields(version: TableSetVersion) -> Mapping[str, int]:
    """Return the indexed fields and their weights for the given index version."""
    return version.marks.get("weights", FIELD_WEIGHTS)


class SearchIndex:
    """A search index stored at ``path``. Indexed fields are persisted with it; pass ``weights`` only to override them.

    Postings are partitioned by term hash bucket, so a search reads only the partitions for its terms. Each document
    shard writes its own file to every partition, so postings are built without a shuffle. Distinct terms are stored
    in a separate table so that fuzzy matching does not scan the postings; after updates or deletes, some of these
    terms may have no remaining postings.

    Bronze does not track soft deletes. They are stored as tombstones in a table of ids and reapplied whenever
    documents are rebuilt from bronze.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        weights: Mapping[str, int] | None = None,
        keep_editions: int | None = None,
    ):
        self.tables = TableSet(spark, path, _LAYOUTS, keep_editions)
        self.chosen_weights = weights and dict(weights)
        self.documents, self.postings, self.terms = (
            self.tables[name] for name in (DOCUMENTS, POSTINGS, TERMS)
        )

    def has_chosen_weights(self, version: TableSetVersion) -> bool:
        return not self.chosen_weights or self.chosen_weights == indexed_fields(version)

    @contextmanager
    def changing(self) -> Iterator[IndexTransaction]:
        """Open a transaction for the next index version. Searches see its changes only after the context exits."""
        with self.tables.next_edition() as txn:
            yield IndexTransaction(txn, self.chosen_weights)

    def replace(self, documents: DataFrame) -> None:
        with self.changing() as index_txn:
            index_txn.replace(documents)

    def adopt_chosen_weights(self) -> None:
        """Persist the configured weights, rebuilding postings only if the set of fields changed. Documents are kept."""
        with self.changing() as index_txn:
            if set(self.chosen_weights) != set(indexed_fields(index_txn.draft)):
                index_txn.derive_postings()
            index_txn.draft.marks["weights"] = self.chosen_weights


class IndexTransaction:
    """Write operations that produce a new version of the index."""

    def __init__(self, txn: Transaction, weights: Mapping[str, int] | None):
        self.draft = txn
        self._chosen_weights = weights
        if DOCUMENTS not in txn.contents:
            self._choose_layout()

    @property
    def has_flags(self) -> bool:
        return DELETED_IDS in self.draft.contents

    def forget_flags(self) -> None:
        self.draft.drop(DELETED_IDS)

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the index with ``documents``, setting ``is_deleted`` for ids that have a tombstone."""
        self.draft.replace(
            DOCUMENTS, self._flagged(documents) if self.has_flags else documents
        )
        self.derive_postings()

    def derive_postings(self) -> None:
        txn = self.draft
        self._choose_layout()
        txn.drop(POSTINGS)
        self._append_postings_of(self._stored_shards())
        txn.replace(TERMS, txn.read(POSTINGS).select("term").distinct())

    def merge_imported(self, ids: DataFrame, documents: DataFrame) -> None:
        """Delete the documents matching ``ids`` and insert ``documents``, preserving their ``is_deleted`` flags."""
        deleted_ids = documents.filter("is_deleted").select("id")
        run_in_parallel(
            self.draft.spark,
            lambda: self._merge(ids.select("id"), documents),
            lambda: self.draft.merge(DELETED_IDS, ids.select("id"), deleted_ids),
        )

    def merge_derived(
        self,
        ids: DataFrame,
        documents: DataFrame,
        previous_ids: DataFrame | None = None,
    ) -> None:
        """Like `merge_imported`, but for bronze-derived documents with ``seq``. Tombstones determine ``is_deleted``.

        Soft deletes carry over when a film is renamed: ``previous_ids`` holds each row's (seq, id) before the change.
        """
        if self.has_flags:
            if previous_ids is not None:
                deleted_ids = semi_join(self.draft.read(DELETED_IDS), ids, "id")
                deleted_documents = documents.join(
                    semi_join(previous_ids, deleted_ids, "id").select("seq"),
                    "seq",
                    "left_semi",
                )
                self.draft.append(
                    DELETED_IDS, deleted_documents.select("id").subtract(deleted_ids)
                )
            documents = materialize(self._flagged(documents))
        self._merge(ids.select("id"), documents)

    def set_flags(self, documents: DataFrame, deleted: bool) -> None:
        """Set ``is_deleted`` on the given documents and add or remove their tombstones. Postings are unchanged."""
        ids = documents.select("id")
        updated_documents = documents.withColumn("is_deleted", lit(deleted))
        run_in_parallel(
            self.draft.spark,
            lambda: self.draft.merge(
                DOCUMENTS, ids, updated_documents, self._files_of(ids)
            ),
            lambda: self.draft.merge(DELETED_IDS, ids, ids if deleted else None),
        )

    def _flagged(self, documents: DataFrame) -> DataFrame:
        tombstones = self.draft.read(DELETED_IDS).withColumn("is_deleted", lit(True))
        return (
            documents.drop("is_deleted")
            .join(tombstones, "id", "left")
            .fillna(False, "is_deleted")
        )

    def _choose_layout(self) -> None:
        weights = self._chosen_weights or indexed_fields(self.draft)
        self.draft.marks |= {"weights": dict(weights), BUCKETS: _TERM_BUCKETS}

    def _stored_shards(self) -> DataFrame:
        """Read all documents in shards, using file splits instead of a shuffle if there are enough row groups."""
        documents = self.draft.read(DOCUMENTS)
        fields = indexed_fields(self.draft)
        num_shards = shard_count(documents, fields)
        shard_bytes = estimated_bytes(documents) // num_shards
        if shard_bytes < _DOCUMENT_PARQUET_OPTIONS["parquet.block.size"]:
            return shard_documents(documents, fields, num_shards)
        return self.draft.read_in_splits(
            DOCUMENTS, shard_bytes, open_files=_TERM_BUCKETS + 1
        )

    def _append_postings_of(self, shards: DataFrame) -> None:
        self.draft.append(
            POSTINGS, build_postings(shards, indexed_fields(self.draft)), arranged=True
        )

    def _files_of(self, ids: DataFrame) -> list[str]:
        return self.draft.files_with(
            DOCUMENTS,
            ids,
            pushdown_predicate(
                "id", collect_pushdown_values(ids, "id", SMALL_KEY_SET_SIZE)
            ),
        )

    def _merge(self, ids: DataFrame, documents: DataFrame) -> None:
        """Merge documents, reindexing only fields whose text changed. Score or revenue updates rewrite no postings."""
        txn = self.draft
        fields = indexed_fields(self.draft)
        files = self._files_of(ids)
        documents = documents.select("id", *schemas.DOCUMENT_FIELDS)
        if (
            files
            and documents.isEmpty()
            and collect_pushdown_values(ids, "id", SMALL_KEY_SET_SIZE) is None
        ):
            self._remove_many(ids, files)
            return
        old_texts = unpivot_field_texts(
            bloom_semi_join(txn.scan_files(DOCUMENTS, files), ids, "id"), fields
        )
        new_texts = unpivot_field_texts(documents, fields)
        run_in_parallel(
            txn.spark,
            lambda: (
                txn.merge(DOCUMENTS, ids, documents, files)
                if files
                else txn.append(DOCUMENTS, documents)
            ),
            lambda: (
                self._exchange_postings(old_texts, new_texts)
                if files
                else self._add_postings(documents)
            ),
        )

    def _remove_many(self, ids: DataFrame, files: list[str]) -> None:
        """Bulk delete documents and postings by id. Text is not read, since this many terms would prune no files."""
        txn = self.draft
        run_in_parallel(
            txn.spark,
            lambda: txn.merge(DOCUMENTS, ids, None, files),
            lambda: txn.merge(POSTINGS, ids, None),
        )

    def _exchange_postings(self, old_texts: DataFrame, new_texts: DataFrame) -> None:
        txn, join_keys = self.draft, ["id", "field"]
        joined_df = old_texts.withColumnRenamed("text", "old_text").join(
            new_texts, join_keys, "full"
        )
        changed_df = materialize(joined_df.filter(~equal_null("old_text", "text")))
        stale_texts = changed_df.filter(isnotnull("old_text")).selectExpr(
            *join_keys, "old_text AS text"
        )
        term_predicate = term_filter(
            collect_pushdown_values(build_postings_from_texts(stale_texts), "term"),
            txn.marks[BUCKETS],
        )
        files = txn.files_with(POSTINGS, stale_texts.select(*join_keys), term_predicate)
        postings = build_postings_from_texts(changed_df.dropna(subset="text"))
        stale_keys = stale_texts.select(*join_keys)
        run_in_parallel(
            txn.spark,
            lambda: (
                txn.merge(POSTINGS, stale_keys, postings, files)
                if files
                else txn.append(POSTINGS, postings)
            ),
            lambda: self._add_terms(postings),
        )

    def _add_postings(self, documents: DataFrame) -> None:
        txn = self.draft
        fields = indexed_fields(self.draft)
        self._append_postings_of(
            shard_documents(documents, fields, shard_count(documents, fields))
        )
        self._add_terms(txn.scan(POSTINGS, written_after=txn.number - 1))

    def _add_terms(self, postings: DataFrame) -> None:
        terms = postings.select("term").distinct()
        self.draft.append(
            TERMS,
            terms.subtract(prefilter_by_key(self.draft.read(TERMS), terms, "term")),
        )
