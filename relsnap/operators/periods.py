"""Records over time: states with the span they were valid, and the state as of a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _changes(records: DataFrame, at: str, *group: str) -> DataFrame:
    """The records of each group that differ from the one before in any column but ``at``."""
    content = F.struct(*(F.col(c) for c in records.columns if c != at))
    before = F.lag(content).over(Window.partitionBy(*group).orderBy(at))
    return records.withColumn("_changed", ~content.eqNullSafe(before)).where("_changed").drop("_changed")


def fold_states(records: DataFrame, key: str, at: str) -> DataFrame:
    """One row per state of each key: the record's columns without ``at``, then valid_from and valid_to.

    Neighbouring records with equal contents are one state, and a return to earlier contents is a new
    one. Rows equal in key and time must be copies. Repeats are dropped per key and month first, so a
    key with very many records is worked on by many tasks, and only its changes meet in one.
    """
    month = F.date_trunc("month", F.col(at))
    monthly = _changes(records.withColumn("_month", month), at, key, "_month").drop("_month")
    states = _changes(monthly, at, key)
    valid_to = F.lead(at).over(Window.partitionBy(key).orderBy(at))
    return states.withColumn("valid_to", valid_to).withColumnRenamed(at, "valid_from").select(
        *(c for c in records.columns if c != at), "valid_from", "valid_to")


def timelines(states: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per key with its states in order: an array of valid_from and the given columns, for ``state_on``."""
    state = F.struct("valid_from", *columns)
    return states.groupBy(key).agg(F.sort_array(F.collect_list(state)).alias("timeline"))


def state_on(timeline: Column, day: Column) -> Column:
    """The last state that began on or before the day, or else the first one; NULL without a day or states.

    Joining timelines by key and looking the day up in them never pairs rows with all states, and leaves
    Spark free to split a key with very many rows.
    """
    begun = F.filter(timeline, lambda s: F.to_date(s["valid_from"]) <= day)
    return F.when(day.isNotNull(), F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get(timeline, F.lit(0))))
