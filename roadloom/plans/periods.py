"""Period-based batching (for example, daily) that is independent of a stream's micro-batch boundaries.

Mutations are buffered in the stored table ``open_mutations`` until later periods begin. Their period is then
*closed*: it becomes one batch of the graph and its edge feed, and the stored watermark ``closed_period`` advances
to it. Late data is never dropped: rows whose period is already closed or null go into the next batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_date, unix_micros
from pyspark.sql.types import DateType, IntegralType, TimestampType

from roadloom.operators.edges import EdgeRule
from roadloom.operators.ordering import with_position
from roadloom.operators.refresh import Mode
from roadloom.plans.updates import stage_batches, stage_mutations
from roadloom.sources.store import Store

OPEN_MUTATIONS_TABLE = "open_mutations"


def stage_periods(
    store: Store,
    mutations: DataFrame,
    period: Column,
    n_open: int = 1,
    mode: Mode | None = None,
    rule: EdgeRule | None = None,
) -> bool:
    """Buffer mutations and close all periods except the latest ``n_open``.

    ``period`` is a date, timestamp or integer. Set ``n_open`` to the number of periods the stream may interleave.
    """
    with_period = mutations.select(
        "seq", "osm_id", "geometry", "tags", period.alias("period")
    )
    if not store.append(
        OPEN_MUTATIONS_TABLE,
        with_period.withColumn("period", _period_to_long(with_period)),
    ):
        return False
    _close_expired_periods(store, n_open, mode, rule)
    return True


def close_periods(
    store: Store, mode: Mode | None = None, rule: EdgeRule | None = None
) -> Store:
    """Apply and publish all buffered mutations, for example when a stream ends or its day is known to be complete."""

    def stage() -> bool:
        if OPEN_MUTATIONS_TABLE not in store:
            return False
        if not _close_expired_periods(store, 0, mode, rule):
            stage_mutations(store, store.read(OPEN_MUTATIONS_TABLE), mode, rule)
        store.forget(OPEN_MUTATIONS_TABLE)
        return True

    return store.update(stage)


def _period_to_long(df: DataFrame) -> Column:
    match df.schema["period"].dataType:
        case DateType():
            return unix_date("period").cast("long")
        case TimestampType():
            return unix_micros("period")
        case IntegralType():
            return col("period").cast("long")
        case other:
            raise ValueError(
                f"a period must be a date, a timestamp or a whole number, not {other.simpleString()}"
            )


def _close_expired_periods(
    store: Store, n_open: int, mode: Mode | None, rule: EdgeRule | None
) -> bool:
    """Apply all expired periods in a single refresh and return whether there were any."""
    pending = store.read(OPEN_MUTATIONS_TABLE)
    on_time = pending.filter(col("period") > store.notes.get("closed_period", -(2**63)))
    periods, n_periods = with_position(on_time.select("period").distinct(), "period")
    if (n_to_close := n_periods - n_open) <= 0:
        return False
    batched = pending.join(periods, "period", "left").withColumn(
        "batch", expr("int(coalesce(position, 0))")
    )
    stage_batches(
        store, batched.filter(col("batch") < n_to_close), n_to_close, mode, rule
    )
    store.notes["closed_period"] = (
        periods.filter(col("position") == n_to_close - 1).first().period
    )
    if n_open:
        store.write(
            OPEN_MUTATIONS_TABLE,
            pending.filter(col("period") > store.notes["closed_period"]),
        )
    return True
