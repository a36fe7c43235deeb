"""Derive validity intervals, field changes, sessions and gaps from per-key history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_validity_intervals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into SCD Type 2 intervals.

    ``valid_from`` is the interval's first timestamp and ``valid_to`` is the start of the next
    interval, or null. ``count_col`` holds its row count. The input must have one row per key and
    timestamp, which also bounds each window partition by the number of source snapshots.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = (
        df.select(*keys, time_col, F.struct(*tracked_cols).alias("_state"))
        .select(
            "*",
            F.lag("_state").over(window).alias("_before"),
            F.row_number().over(window).alias("_place"),
            F.count("*").over(unbounded_window).alias("_observed"),
        )
        .filter("NOT _state <=> _before")
    )
    next_row_number = F.coalesce(F.lead("_place").over(window), F.col("_observed") + 1)
    return interval_starts.select(
        *keys,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(window).alias("valid_to"),
        (next_row_number - F.col("_place")).alias(count_col),
        "_state.*",
    )


def changed_fields(
    old_col: str, new_col: str, fields: Sequence[str], name_col: str
) -> Column:
    """Generate a ``(name_col, old_value, new_value)`` row per field that differs in two structs.

    Values are compared in their original types with null-safe equality and reported as strings.
    """
    changes = ", ".join(
        f"""CASE WHEN NOT {old_col}.`{field}` <=> {new_col}.`{field}` THEN named_struct(
            '{name_col}', '{field}',
            'old_value', string({old_col}.`{field}`),
            'new_value', string({new_col}.`{field}`)) END""" for field in fields
    )
    return F.inline(F.expr(f"array_compact(array({changes}))"))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    max_gap_days: int,
    output_col: str,
) -> DataFrame:
    """Number each key's sessions from 1; a gap longer than ``max_gap_days`` starts a new session.

    The input must have one row per key and date, so the date range bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    gap_days = F.datediff(date_col, F.lag(date_col).over(window))
    gap_count = F.count_if(F.col("_pause") > max_gap_days).over(window)
    return (
        df.withColumn("_pause", gap_days)
        .withColumn(output_col, gap_count.cast("int") + 1)
        .drop("_pause")
    )


def find_date_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each missing date range within a key's history."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.select(*keys, date_col)
        .distinct()
        .select(
            *keys,
            F.date_add(date_col, 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
        )
        .filter("gap_start <= gap_end")
    )


def as_of_join(
    events: DataFrame, states: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each event to the latest state for its key on or before the event date.

    Both inputs must have one row per key and date. They are unioned into one timeline per key
    and the state is forward-filled, which avoids a range join.
    """
    join_cols = [*keys, date_col]

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in join_cols]
        return df.select(*join_cols, F.struct(*value_cols).alias(struct_name))

    timeline = pack_values(events, "_event").unionByName(
        pack_values(states, "_state"), True
    )
    state = F.last("_state", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
    return (
        timeline.withColumn("_state", state)
        .filter("_event IS NOT NULL")
        .select(*join_cols, "_event.*", "_state.*")
    )
