"""The tables of a film catalogue and their storage locations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from filmlake import schemas
from filmlake.operators.extras import expand_extras
from filmlake.search.index import SearchIndex
from filmlake.sources.bronze import BLOCK_ROWS, CHANGE_REPORTS, MOVIES, Bronze
from filmlake.sources.database import Database
from filmlake.sources.editions import Layout
from filmlake.sources.keys import KeyTables
from filmlake.sources.table import Table, TableSet

BRONZE = "bronze"
INDEX = "index"
SILVER = "silver"
GOLD = "gold"
KEYS = "keys"
GOLD_TOTALS = "gold_totals"


class Lake:
    """A film catalogue stored under ``root``. The constructor performs no I/O.

    Each layer is stored in a subdirectory named after it unless a location is given. If ``database`` is set, the gold
    tables are also published there on every refresh. The search index persists its field configuration;
    ``search_weights`` overrides it at the next refresh. ``keep_editions`` (at least 1) sets the retention: files
    written by this process are deleted once they have been superseded for more than that many versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
        database: Database | None = None,
        search_weights: Mapping[str, int] | None = None,
        block_rows: int = BLOCK_ROWS,
        keep_editions: int | None = None,
    ):
        if keep_editions is not None and keep_editions < 1:
            raise ValueError(
                "Keep at least one earlier edition: a job may still be reading it"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._keep_editions = keep_editions
        paths = [
            path or f"{self.root}/{name}"
            for name, path in ((BRONZE, bronze), (SILVER, silver), (GOLD, gold))
        ]
        if len(set(paths)) < len(paths):
            raise ValueError(
                "Bronze, silver and gold each need a location of their own"
            )

        def build_table_set(path: str, table_schemas: Mapping[str, str]) -> TableSet:
            return TableSet(
                spark,
                path,
                {name: Layout(ddl) for name, ddl in table_schemas.items()},
                keep_editions,
            )

        self.bronze = Bronze(spark, paths[0], block_rows, keep_editions)
        self.silver = build_table_set(paths[1], schemas.SILVER)
        self.gold = build_table_set(
            paths[2], schemas.GOLD | {GOLD_TOTALS: schemas.GOLD_TOTALS}
        )
        self.gold_totals = self.gold[GOLD_TOTALS]
        self.index = SearchIndex(
            spark, f"{self.root}/{INDEX}", search_weights, keep_editions
        )
        self.keys = KeyTables(spark, f"{self.root}/{KEYS}", self.bronze, keep_editions)

    def layers(self) -> dict[str, TableSet]:
        """Return the table set of each layer. Tables in a set are committed together."""
        derived = {
            INDEX: self.index.tables,
            SILVER: self.silver,
            GOLD: self.gold,
            KEYS: self.keys.tables,
        }
        return {BRONZE: self.bronze.tables, **derived}

    def tables(self) -> dict[str, Table]:
        """Return the existing tables of all layers, keyed by name."""
        return {
            name: tables[name]
            for tables in self.layers().values()
            for name in tables.latest().contents
        }

    def side_table(
        self, relative_path: str, schema: str, **layout_options: Any
    ) -> Table:
        """Return a standalone table under the root that belongs to no layer."""
        return Table.alone(
            self.spark,
            f"{self.root}/{relative_path}",
            schema,
            self._keep_editions,
            **layout_options,
        )

    def report(self, name: str) -> Table:
        """Return a log table that jobs append to, such as rejected files, rejected requests or per-id outcomes."""
        if name in CHANGE_REPORTS:
            return self.bronze.tables[name]
        return self.side_table(f"reports/{name}", schemas.REPORT, extensible=True)

    def read_bronze(self, extra_columns: Iterable[str] = ()) -> DataFrame:
        """Read bronze with all extra source fields in the ``extras`` map, and ``extra_columns`` also as columns."""
        return expand_extras(self.bronze.read(), extra_columns)

    def read_silver(self) -> dict[str, DataFrame]:
        """Read the ten star schema tables from a single consistent snapshot."""
        snapshot = self.silver.latest()
        return {name: snapshot.read(name) for name in schemas.SILVER}

    def read_gold(self) -> dict[str, DataFrame]:
        snapshot = self.gold.latest()
        return {name: snapshot.read(name) for name in schemas.GOLD}

    def register_views(self, extra_columns: Iterable[str] = ()) -> None:
        """Register the current bronze, silver and gold tables as temporary views for ``spark.sql``."""
        tables = {
            MOVIES: self.read_bronze(extra_columns),
            **self.read_silver(),
            **self.read_gold(),
        }
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
