"""Keep the search index, silver, gold and the key tables in sync with bronze.

Every job ends with `incremental_refresh`, which needs no information about the job: each layer reads its pending
changes from storage. A run with no new changes is therefore a no-op, and crash recovery applies the same changes
through the same code path as the failed run would have.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from filmlake import schemas
from filmlake.jobs import layers as write
from filmlake.operators.cleaning import require_columns
from filmlake.operators.gold import GOLD_TABLE_COLUMNS
from filmlake.runtime import run_in_parallel, temporary_results
from filmlake.sources.bronze import MOVIES, Snapshot, get_synced_version
from filmlake.sources.lake import GOLD, INDEX, KEYS, SILVER, Lake
from filmlake.sources.table import TableSet

log = logging.getLogger(__name__)

LAYERS = (INDEX, SILVER, GOLD, KEYS)


def initialize(lake: Lake) -> None:
    """Create any missing bronze, silver and gold tables as empty tables with their schemas.

    Gold tables are also created in the lake's database, if it has one. Existing tables are not modified.
    """
    table_specs = (
        (lake.bronze.tables, [MOVIES]),
        (lake.silver, schemas.SILVER),
        (lake.gold, schemas.GOLD),
    )
    run_in_parallel(
        lake.spark, *(partial(_create_missing_tables, *spec) for spec in table_specs)
    )
    if lake.database:
        initialize_database(lake)


def _create_missing_tables(tables: TableSet, names: Sequence[str]) -> None:
    if not tables.latest().contents.keys() >= set(names):
        with tables.next_edition() as txn:
            run_in_parallel(
                tables.spark, *(partial(txn.create, name) for name in names)
            )


def initialize_database(lake: Lake) -> None:
    """Create any missing gold tables, with their primary keys, in the lake's serving database."""
    for name, columns in schemas.GOLD.items():
        lake.database.create(
            lake.spark, name, columns, primary_key=GOLD_TABLE_COLUMNS[name][0]
        )


def get_layer_versions(lake: Lake) -> dict[str, int | None]:
    """Return the current bronze version and the version each layer is synced to (None if it was never built)."""
    tables = lake.layers()
    return {
        "bronze": lake.bronze.version(),
        **{name: get_synced_version(tables[name].latest()) for name in LAYERS},
    }


def incremental_refresh(
    lake: Lake, layers: Sequence[str] = LAYERS, now: datetime | None = None
) -> list[str]:
    """Refresh any stale ``layers`` from bronze and return their names.

    The index, gold and the key tables only process the affected rows, no matter how far behind they are. Silver is
    appended to if the bronze changes are append-only, and rebuilt otherwise.
    """
    bronze = lake.bronze.snapshot()

    def is_current(layer: str) -> bool:
        snapshot = lake.layers()[layer].latest()
        return bronze.is_reflected_by(snapshot) and (
            layer != INDEX or lake.index.has_chosen_weights(snapshot)
        )

    stale_layers = [layer for layer in _sort_layers(layers) if not is_current(layer)]
    steps = {
        INDEX: write.advance_index,
        SILVER: write.advance_silver,
        GOLD: partial(write.advance_gold, now=now),
        KEYS: write.advance_keys,
    }
    _run_refresh_steps(lake, bronze, steps, stale_layers)
    return stale_layers


def full_refresh(
    lake: Lake,
    layers: Sequence[str] = LAYERS,
    now: datetime | None = None,
    keep_flags: bool = False,
) -> None:
    """Rebuild ``layers`` from the full bronze table, regardless of their current state.

    The index keeps its fields but drops imported documents, and clears soft deletes unless ``keep_flags`` is set. It
    is rebuilt from renormalized rows keyed by recomputed id, and later refreshes use the same id strategy. Bronze is
    not modified; use `filmlake.jobs.change.repair_bronze` to give it the same ids.
    """
    steps = {
        INDEX: partial(write.refill_index, keep_flags=keep_flags),
        SILVER: partial(write.advance_silver, rebuild=True),
        GOLD: partial(write.advance_gold, now=now, rebuild=True),
        KEYS: partial(write.advance_keys, rebuild=True),
    }
    _run_refresh_steps(lake, lake.bronze.snapshot(), steps, _sort_layers(layers))


def _sort_layers(layers: Sequence[str]) -> list[str]:
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(
            f"Unknown layers {sorted(unknown)}: expected any of {', '.join(LAYERS)}"
        )
    return [layer for layer in LAYERS if layer in layers]


def _run_refresh_steps(
    lake: Lake,
    bronze: Snapshot,
    steps: Mapping[str, Callable[..., None]],
    layers: list[str],
) -> None:
    if layers:
        require_columns(bronze.read().columns)
        with temporary_results(lake.spark):
            run_in_parallel(
                lake.spark, *(partial(steps[layer], lake, bronze) for layer in layers)
            )
        log.info(
            "Bronze version %d is reflected by %s", bronze.version, ", ".join(layers)
        )
