"""Track film renames through a change log in which each entry targets the id produced by earlier entries.

Log entries are numbered as *steps* from 1; stored rows exist from step 0. A row's outcome depends only on
its id, its titles and the step at which it appeared, so rows that share these are tracked as one *cohort*.

Each iteration advances every cohort directly to the next entry that retitles or deletes it. The number of iterations
therefore depends on the longest rename chain, not on the length of the log. An iteration cannot skip ahead in a
chain, because the id after a rename is a hash of both titles and an entry may set only one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from filmlake.functions.identity import derive_film_id
from filmlake.operators.changes import patched_value, parse_patches
from filmlake.operators.keyed import lookup, semi_join
from filmlake.operators.ordering import (
    Ordering,
    join_intervals,
    number_rows,
    range_count,
)
from filmlake.runtime import IterationResults, materialize
from filmlake.schemas import TITLE_FIELDS

# Entries that set the same field of the same id, in log order.
FIELD_HISTORY = Ordering(group=("uuid", "field"), ranges=("range",), by=("step",))


@dataclass(frozen=True)
class ChangeLog:
    """Log ``entries``, each with a ``step`` up to ``steps``, a ``uuid``, a ``deletes`` flag and field assignments."""

    entries: DataFrame
    steps: int

    @classmethod
    def of(cls, entries: DataFrame, order_by: Sequence[str]) -> ChangeLog:
        return cls(*number_rows(entries, order_by, "step"))

    def range_of(self, step_col: str) -> Column:
        width = self.steps // range_count(self.entries.sparkSession) + 1
        return expr(f"{step_col} div {width}").alias("range")


def cohort_key(start_step: Column) -> Column:
    """Build the cohort key for a row that has existed since ``start_step``."""
    return struct(
        "uuid", *TITLE_FIELDS, start_step.cast("bigint").alias("since")
    ).alias("cohort")


def initial_states(df: DataFrame) -> DataFrame:
    """Return each distinct cohort in ``df`` with its initial state: uuid, titles and start step (``since``)."""
    return df.select("cohort").distinct().select("cohort", "cohort.*")


def follow_renames(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Track stored rows through accepted update entries, applied sequentially by ordinal.

    Returns seq, stored_uuid, final_uuid, both final titles and ``renames`` for rows whose id changed at least once.
    """
    patches = parse_patches(updates.select("ordinal", "uuid", "patch"), TITLE_FIELDS)
    log = ChangeLog.of(
        patches.dropna("all", subset=TITLE_FIELDS).withColumn("deletes", lit(False)),
        ["ordinal"],
    )

    stored = bronze.select("seq", "uuid", cohort_key(lit(0)))
    transitions = trace_transitions(
        semi_join(initial_states(stored), log.entries, "uuid"), log
    )
    outcomes = transitions.groupBy("cohort").agg(
        max_by(struct(col("uuid").alias("final_uuid"), *TITLE_FIELDS), "since").alias(
            "last"
        ),
        count_if(col("uuid") != col("left_uuid")).cast("int").alias("renames"),
    )
    renamed = lookup(stored, outcomes.filter("renames > 0"), "cohort")
    return renamed.selectExpr("seq", "uuid AS stored_uuid", "last.*", "renames")


def trace_transitions(states: DataFrame, log: ChangeLog) -> DataFrame:
    """Return every title change and deletion of each cohort, starting from its initial state.

    Each transition has the cohort's new state, a ``deleted`` flag, and the previous state's id and start step
    as ``left_uuid`` and ``left_since``.
    """
    exit_events = _next_exit_events(log)
    is_noop = ~col("event.deletes") & equal_null(
        "value", _by_field("name", "orig_title")
    )
    first_change = F.min(
        when(is_noop, col("next_other")).otherwise(col("event"))
    ).alias("event")
    titles = [patched_value("event", title).alias(title) for title in TITLE_FIELDS]
    transition_cols = [
        col("uuid").alias("left_uuid"),
        col("since").alias("left_since"),
        derive_film_id(*titles).alias("uuid"),
        *titles,
        col("event.step").alias("since"),
        col("event.deletes").alias("deleted"),
    ]

    transitions = IterationResults()
    while True:
        candidates = join_intervals(states, exit_events, "uuid", "since", log.steps)
        changes = (
            candidates.groupBy("cohort", "uuid", *TITLE_FIELDS, "since")
            .agg(first_change)
            .dropna(subset="event")
        )
        states = transitions.store(changes.select("cohort", *transition_cols)).filter(
            "NOT deleted"
        )
        if states.isEmpty():
            return transitions.all_rows()


def _by_field(name_expr: str, orig_title_expr: str) -> Column:
    return expr(
        f"CASE field WHEN 'name' THEN {name_expr} WHEN 'orig_title' THEN {orig_title_expr} END"
    )


def _next_exit_events(log: ChangeLog) -> DataFrame:
    """Return the next ``event`` that could rename or delete a row, per id, event type and step interval.

    The event type (``field``) is a name update, an original title update or a deletion. Setting a title to its
    current ``value`` is a no-op, so ``next_other`` holds the first later event with a different value.
    """
    types = [when(isnotnull(title), title) for title in TITLE_FIELDS] + [
        when(col("deletes"), "deletion")
    ]
    events = log.entries.select(
        "uuid",
        "step",
        log.range_of("step"),
        struct("step", "deletes", *TITLE_FIELDS).alias("event"),
        explode(array_compact(array(*types))).alias("field"),
    ).withColumn("value", _by_field("event.name.value", "event.orig_title.value"))

    events = materialize(
        FIELD_HISTORY.max_before(events, previous=struct("step", "value"))
    )
    change_event = when(~equal_null("value", "previous.value"), col("event"))
    exit_events = FIELD_HISTORY.min_after(events, next_other=change_event).selectExpr(
        "uuid",
        "coalesce(previous.step, 0) AS first_step",
        "step - 1 AS last_step",
        "field",
        "value",
        "event",
        "next_other",
    )
    return materialize(exit_events)
