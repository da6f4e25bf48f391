"""Replay inserts, updates and deletes in bulk, with the same result as applying them sequentially.

1. Merge the three request types into one numbered change log.
2. Track stored rows and all candidate inserts through the renames and deletes (see `filmlake.operators.renames`).
   This yields each cohort's *id intervals*: which id it holds during which steps.
3. Use the intervals to reject inserts whose id was already in use.
4. Use them again to match entries to each cohort and find the latest value of each non-title field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from filmlake.operators.changes import patched_value, parse_patches
from filmlake.operators.keyed import last_per_key, lookup, union_all, semi_join
from filmlake.operators.ordering import Ordering, join_intervals
from filmlake.operators.renames import (
    FIELD_HISTORY,
    ChangeLog,
    cohort_key,
    initial_states,
    trace_transitions,
)
from filmlake.operators.sieve import bloom_left_join
from filmlake.runtime import run_in_parallel, materialize
from filmlake.schemas import FILM_FIELDS, TITLE_FIELDS

# Requests received at the same time are applied in this order.
_CREATE, _UPDATE, _DELETE = range(3)

_OTHER_FIELDS = tuple(field for field in FILM_FIELDS if field not in TITLE_FIELDS)
_BY_ARRIVAL = Ordering(group=("uuid",), ranges=("range",), by=("since",))


def replay(
    bronze: DataFrame, creates: DataFrame, updates: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return the rows left after applying all requests in arrival order, each to the result of the previous ones.

    ``creates`` holds the cleaned records of accepted requests and should be materialized. ``updates`` and ``deletes``
    hold accepted entries. The result has bronze's columns and ``_changed``. A created row has no ``seq`` yet, but has
    its ``_request_id``, its ``_record_no`` and the ``_step`` at which it was inserted.
    """
    spark = bronze.sparkSession
    entries = materialize(_change_entries(updates, deletes))
    log = _merge_log(creates, entries)
    stored = bronze.withColumn("_step", lit(0))
    created = _created_rows(creates, log)

    referenced_ids = entries.select("uuid").union(creates.select("uuid"))
    start_states = materialize(
        semi_join(
            initial_states(_union_by_cohort(stored, created)), referenced_ids, "uuid"
        )
    )
    transitions, assignments = run_in_parallel(
        spark,
        lambda: trace_transitions(start_states, log),
        lambda: _setting_validity_intervals(log),
    )
    states = start_states.withColumn("deleted", lit(False)).unionByName(
        transitions.drop("left_uuid", "left_since")
    )
    end_states = materialize(last_per_key(states, "cohort", "since"))
    intervals = _id_intervals(transitions, end_states, log)

    end_structs = end_states.select(
        "cohort", struct("deleted", "uuid", *TITLE_FIELDS).alias("end")
    )
    rejected, outcomes = run_in_parallel(
        spark,
        lambda: _rejected_insertions(intervals, log),
        lambda: materialize(
            end_structs.join(
                _latest_cohort_patches(intervals, assignments, log), "cohort", "left"
            )
        ),
    )
    inserted = lookup(
        _union_by_cohort(created).select("row", _insertion_key()),
        rejected,
        "insertion",
        "left_anti",
    )
    return _apply_final_states(
        _union_by_cohort(stored, inserted.select("row.*")), outcomes
    )


def _change_entries(updates: DataFrame, deletes: DataFrame) -> DataFrame:
    update_entries = parse_patches(updates).withColumn("operation", lit(_UPDATE))
    return union_all([update_entries, deletes.withColumn("operation", lit(_DELETE))])


def _merge_log(creates: DataFrame, entries: DataFrame) -> ChangeLog:
    """Build a log with one step per create request or entry. A request uses the timestamp of its earliest entry."""
    request_keys = ["operation", "request_id"]
    request_times = entries.groupBy(*request_keys).agg(
        F.min("received_at").alias("received_at")
    )
    create_requests = creates.selectExpr(
        "request_id", "received_at", f"{_CREATE} AS operation"
    ).distinct()
    steps = union_all(
        [
            lookup(entries.drop("received_at"), request_times, request_keys),
            create_requests,
        ]
    )
    return ChangeLog.of(
        steps.withColumn("deletes", col("operation") == _DELETE),
        ["received_at", *request_keys, "ordinal"],
    )


def _created_rows(creates: DataFrame, log: ChangeLog) -> DataFrame:
    """Return all candidate inserts with the log step of their request."""
    steps = log.entries.filter(col("operation") == _CREATE).select("request_id", "step")
    return lookup(creates, steps, "request_id").selectExpr(
        "request_id AS _request_id",
        "record_no AS _record_no",
        "step AS _step",
        "uuid",
        *FILM_FIELDS,
    )


def _union_by_cohort(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and return each row as a struct alongside its cohort key."""
    return union_all(dfs).select(cohort_key(col("_step")), struct("*").alias("row"))


def _id_intervals(
    transitions: DataFrame, end_states: DataFrame, log: ChangeLog
) -> DataFrame:
    """Return the validity interval of each id a cohort holds. Entries apply to it if ``since < step <= until``."""
    closed = transitions.selectExpr(
        "cohort", "left_uuid AS uuid", "left_since AS since", "since AS until"
    )
    current = end_states.filter("NOT deleted").select(
        "cohort", "uuid", "since", lit(log.steps).alias("until")
    )
    return closed.unionByName(current)


def _insertion_key() -> Column:
    """Build a key from a cohort's initial id and step. Cohorts that share it are inserted or rejected together."""
    return struct("cohort.uuid", "cohort.since").alias("insertion")


def _rejected_insertions(intervals: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the insertions whose id is already in use.

    An insertion is rejected if a confirmed row holds its id at that step, and accepted if no confirmed or
    unresolved row does. Each iteration resolves at least the earliest unresolved insertion, and any number
    of consecutive retries of one film takes two iterations.
    """
    since = col("since")
    until = col("until")
    inserted = col("inserted")
    was_stored = col("insertion.since") == 0
    is_insertion = ~was_stored & (since == col("insertion.since"))
    can_insert = when(col("surely_held") >= since, False).when(
        coalesce("perhaps_held", lit(0)) < since, True
    )

    intervals = intervals.groupBy("uuid", "since", _insertion_key()).agg(
        F.max("until").alias("until")
    )
    matched = materialize(
        semi_join(intervals, intervals.filter(is_insertion), "uuid").select(
            "*", log.range_of("since")
        )
    )
    statuses = matched.filter(is_insertion).selectExpr(
        "insertion", "boolean(null) AS inserted"
    )
    while True:
        candidates = lookup(matched, statuses, "insertion", "left").filter(
            "inserted IS NOT FALSE"
        )
        usage = _BY_ARRIVAL.max_before(
            candidates,
            surely_held=when(was_stored | inserted, until),
            perhaps_held=until,
        )
        new_statuses = usage.filter(is_insertion).select(
            "insertion", can_insert.alias("inserted")
        )
        statuses = materialize(new_statuses.union(statuses.filter(~inserted)))
        if statuses.filter(inserted.isNull()).isEmpty():
            return statuses.filter(~inserted).select("insertion")


def _setting_validity_intervals(log: ChangeLog) -> DataFrame:
    """Return the step interval during which each assignment to a non-title field is the latest for its id."""
    assigned_fields = array_compact(
        array(*(when(isnotnull(field), field) for field in _OTHER_FIELDS))
    )
    assignments = log.entries.select(
        "uuid", "step", log.range_of("step"), explode(assigned_fields).alias("field")
    )
    with_next_step = FIELD_HISTORY.min_after(assignments, next_step=col("step"))
    interval_exprs = (
        "step AS first_step",
        f"coalesce(next_step - 1, {log.steps}) AS last_step",
    )
    return materialize(with_next_step.selectExpr("uuid", *interval_exprs))


def _latest_cohort_patches(
    intervals: DataFrame, assignments: DataFrame, log: ChangeLog
) -> DataFrame:
    """Build a ``patch`` per cohort with the latest assignment to each non-title field across all of its ids."""
    effective = join_intervals(intervals, assignments, "uuid", "until", log.steps)
    applied = effective.filter("first_step > since").selectExpr(
        "cohort", "first_step AS step"
    )
    latest = (
        expr(f"max_by({field}, if({field} IS NULL, null, step)) AS {field}")
        for field in _OTHER_FIELDS
    )
    return (
        lookup(applied, log.entries, "step")
        .groupBy("cohort")
        .agg(struct(*latest).alias("patch"))
    )


def _apply_final_states(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply each cohort's ``end`` state and ``patch`` to its rows. Rows that the log never references have neither."""
    remaining = bloom_left_join(df, outcomes, "cohort").filter(
        "end.deleted IS NOT TRUE"
    )
    remaining = remaining.selectExpr("row.*", "end AS _end", "patch AS _patch")

    film = struct("uuid", *FILM_FIELDS)
    final_cols = {field: patched_value("_patch", field) for field in _OTHER_FIELDS}
    final_cols |= {
        column: expr(f"if(_end IS NULL, {column}, _end.{column})")
        for column in ("uuid", *TITLE_FIELDS)
    }
    replayed = remaining.withColumns({**final_cols, "_before": film}).withColumn(
        "_changed", film != col("_before")
    )
    return replayed.drop("_end", "_patch", "_before")
