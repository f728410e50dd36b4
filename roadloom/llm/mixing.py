"""Mix sources to target weights by repeating and sampling their documents, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from roadloom.llm.frames import unwrap, wrap
from roadloom.operators.ordering import with_position
from roadloom.operators.skew import with_join_hint
from roadloom.workspace import measured

# A transform that adds ``weight`` to a DataFrame with one row per ``source`` and a ``source_size`` column.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a transform that assigns weights by source name. The ``None`` key matches a null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(*weights: float) -> Weights:
    """Return a transform that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = with_position(
            sources.withColumn("unnamed", isnull("source")), "unnamed", "source"
        )
        weight_idx = (col("position") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    source: str = "source",
    id_column: str = "doc_id",
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` size and the row's number of ``copies`` in the mix.

    A total of ``budget`` times the corpus size is allocated to sources by weight. Targets are capped at ``max_repeats``
    times the source size, and the excess is redistributed to the others. A source's sampling rate is its target divided
    by its size. Each document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part.

    Sampling hashes the seed, id and source, so it is deterministic and duplicate rows get the same result; rows
    with a null id are hashed by size instead. A null source is treated as its own source. A null or negative size
    counts as 0, and a source with zero size or weight gets no copies.
    Existing columns with the same names are replaced, and empty input gives no rows.
    """
    size = greatest(size.cast("long"), lit(0))
    sample_hash = xxhash64(lit(seed), id_column, source, when(isnull(id_column), size))
    rows = wrap(
        docs,
        source=col(source),
        size=size,
        draw=shiftrightunsigned(sample_hash, 11) / 2.0**53,
    )
    sources, totals = measured(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")),
        n="count(*)",
        size="sum(source_size)",
    )
    targets = _with_target_sizes(
        weights(sources), budget * (totals["size"] or 0), max_repeats
    )
    targets = with_join_hint(
        targets.selectExpr("source AS named", "source_size", "target"), totals["n"]
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    planned = rows.join(targets, col("source").eqNullSafe(col("named"))).withColumn(
        "copies", copies
    )
    return unwrap(planned, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    source: str = "source",
    id_column: str = "doc_id",
    **plan_kwargs,
) -> DataFrame:
    """Return each input row, unchanged, as many times as ``plan_mix`` specifies for the same arguments."""
    rows = wrap(docs, source=col(source), doc_id=col(id_column), size=size)
    planned = plan_mix(rows, weights, col("size"), **plan_kwargs)
    return unwrap(
        planned.select("*", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _with_target_sizes(
    sources: DataFrame, total_size: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` by raising the allocation per unit of weight until no further source reaches its cap."""
    cap = col("source_size") * float(max_repeats)
    weight = greatest("weight", lit(0.0))
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * size_per_weight, cap))
        size_per_weight = (total_size - (capped_size or 0.0)) / uncapped_weight
        prev_n_capped = n_capped
