"""Streaming merge of partial updates into bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from filmlake import schemas
from filmlake.jobs.change import rewrite_rows
from filmlake.jobs.refresh import GOLD, INDEX, KEYS, incremental_refresh
from filmlake.operators import changes
from filmlake.operators.keyed import collect_pushdown_values, lookup, semi_join
from filmlake.operators.sieve import bloom_semi_join, prefilter_by_key
from filmlake.runtime import repartition_for_write, run_in_parallel, materialize
from filmlake.sources.lake import Lake
from filmlake.streaming.journal import Journal, Step

_REJECTED_SCHEMA = "ordinal bigint, request_id bigint, given_uuid string, fault string"
_PATCHES_SCHEMA = "uuid string, entries bigint, last_ordinal bigint, " + ", ".join(
    f"{field} struct<ordinal: bigint, value: {data_type}>"
    for field, data_type in schemas.FILM_TYPES.items()
)


class UpdateStream:
    """Applies update entries in any order, keeping the value with the highest ``ordinal`` for each id and field.

    Entries are validated independently: an invalid one goes to ``rejected`` and the rest of its request is applied.
    They reference rows by the ids that bronze had when the stream first ran, so the stream must be its only writer.

    Each micro-batch updates the index, gold and the key tables incrementally. An update can shift keys across the
    whole star schema, so by default silver is left to a scheduled refresh.
    """

    def __init__(
        self,
        lake: Lake,
        refresh: Sequence[str] = (INDEX, GOLD, KEYS),
        name: str = "updates",
    ):
        self._lake = lake
        self._refresh = refresh
        self._journal = Journal(lake, name)
        self._originals = self._journal.table(
            "originals", f"seq bigint, uuid string, {schemas.FILM}"
        )
        self._patches = self._journal.table("patches", _PATCHES_SCHEMA, key="uuid")
        self.rejected = self._journal.table("rejected", _REJECTED_SCHEMA, key="ordinal")

    def run(self, entries: DataFrame, every_seconds: int | None = None) -> None:
        validated = changes.validate_ids(entries.withColumn("given_uuid", col("uuid")))
        self._journal.run(validated, self._merge, every_seconds)

    def changed_rows(self) -> DataFrame:
        """Return the bronze rows that differ from their pre-stream values, with the ``last_ordinal`` of their updates."""
        film = struct(*schemas.FILM_FIELDS)
        originals = self._originals.read().select("seq", "uuid", film.alias("original"))
        targets = lookup(
            originals, self._patches.read().select("uuid", "last_ordinal"), "uuid"
        ).drop("uuid")
        targets = materialize(repartition_for_write(targets))
        current = prefilter_by_key(
            self._lake.bronze.read().select("seq", "uuid", *schemas.FILM_FIELDS),
            targets,
            "seq",
        )
        return (
            current.join(targets, "seq")
            .filter(film != col("original"))
            .drop("original")
        )

    def _merge(self, step: Step) -> None:
        # Each row is saved before its first update, so unsaved rows still have the ids that entries reference.
        targets = bloom_semi_join(
            self._lake.keys.rows_for(step.rows, "uuid"), step.rows, "uuid"
        )
        self._originals.append(
            repartition_for_write(
                targets.join(self._originals.read(), "seq", "left_anti")
            )
        )
        originals = self._originals.read()

        validated = materialize(changes.validate_patches(step.rows, originals))
        valid_entries = validated.filter(isnull("fault"))
        existing_patches = semi_join(self._patches.read(), valid_entries, "uuid")
        patches = materialize(
            changes.combine_patches(
                changes.compact_patches(valid_entries).unionByName(existing_patches)
            )
        )
        run_in_parallel(
            self._lake.spark,
            lambda: self._rewrite(changes.apply_patches(originals, patches)),
            lambda: self._patches.upsert(patches),
            lambda: self.rejected.upsert(validated.filter(isnotnull("fault"))),
        )
        incremental_refresh(self._lake, self._refresh)

    def _rewrite(self, patched: DataFrame) -> None:
        """Rewrite the bronze rows that differ from ``patched``, including those that revert to their original values."""
        fields = ("uuid", *schemas.FILM_FIELDS)
        targets = materialize(
            repartition_for_write(
                patched.select("seq", struct(*fields).alias("_wanted"))
            )
        )
        current = self._lake.bronze.snapshot().rows_at(
            targets, collect_pushdown_values(targets, "seq")
        )
        outdated = materialize(
            repartition_for_write(
                current.join(targets, "seq").filter(struct(*fields) != col("_wanted"))
            )
        )
        if not outdated.isEmpty():
            rewrite_rows(
                self._lake,
                outdated,
                outdated.withColumns({f: col("_wanted")[f] for f in fields}),
            )
