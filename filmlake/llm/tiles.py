"""Pairwise row comparison within index cells, using tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from filmlake.llm.tasks import map_groups
from filmlake.operators.keyed import lookup
from filmlake.runtime import materialize

Tiles = Iterator[tuple[pa.Table, pa.Table]]


def compare_in_tiles(
    build_df: DataFrame,
    probe_df: DataFrame,
    cell_keys: Sequence[str],
    tile_shape: tuple[int, int],
    compare: Callable[[Tiles], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Pass each tile's (build, probe) tables to ``compare``, covering every build/probe pair in a cell exactly once.

    Both inputs must have the same columns, including ``id`` and the numeric ``cell_keys``. A cell is a single tile
    unless its build or probe row count exceeds ``tile_shape``. Such skewed cells are split by id hash into a grid of
    tiles of roughly that shape, which are distributed across tasks. No rows are dropped by the split.
    """
    is_probe = col("visitor")
    grid_height = coalesce("down", lit(1))
    grid_width = coalesce("across", lit(1))
    combined_df = build_df.withColumn("visitor", lit(False)).unionByName(
        probe_df.withColumn("visitor", lit(True))
    )
    grid_shapes_df = combined_df.groupBy(*cell_keys).agg(
        greatest(ceil(count_if(~is_probe) / tile_shape[0]), lit(1)).alias("down"),
        greatest(ceil(count_if(is_probe) / tile_shape[1]), lit(1)).alias("across"),
    )
    skewed_cells_df = materialize(grid_shapes_df.filter("down > 1 OR across > 1"))

    grid_row = pmod(xxhash64("id"), grid_height)
    grid_column = pmod(xxhash64("id"), grid_width)
    column_tile_ids = sequence(grid_column, grid_height * grid_width - 1, grid_width)
    row_tile_ids = sequence(grid_row * grid_width, (grid_row + 1) * grid_width - 1)
    tile_id = explode(when(is_probe, column_tile_ids).otherwise(row_tile_ids))
    tiled_df = (
        lookup(combined_df, skewed_cells_df, cell_keys, "left")
        .withColumn("tile", tile_id)
        .drop("down", "across")
    )
    return map_groups(
        tiled_df,
        [*cell_keys, "tile"],
        [],
        lambda tables: compare(_split_tile_sides(tables)),
        schema,
    )


def _split_tile_sides(tables: Iterator[pa.Table]) -> Tiles:
    for table in tables:
        build_table = table.filter(pc.invert(table["visitor"]))
        probe_table = table.filter(table["visitor"])
        if build_table.num_rows and probe_table.num_rows:
            yield build_table, probe_table
