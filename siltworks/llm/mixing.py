"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document gets
``floor(rate)`` copies, plus one more if its normalized hash is below the rate's fractional part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.sql_text import name_sql
from siltworks.llm.text import sanitize_text, word_count
from siltworks.operators.joins import join_on
from siltworks.operators.ordered import number_rows
from siltworks.scratch import workspace

# The number of evenly spaced values in [0, 1) that a double can represent exactly.
_SAMPLING_RESOLUTION = 2**53


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture, sized in words or in the unit of ``size_column``.

    ``weights`` maps each source to its weight; unlisted sources get 0. A sequence of weights is
    instead assigned round-robin to the sources, sorted by code point with nulls last. The total
    budget, ``volume`` times the corpus size, is allocated by weight. Each source is capped at
    ``max_repeats`` times its own size, and any excess is redistributed to the other sources.

    In a small source, a few long documents can push a sample far from the target. To limit this,
    ``draws`` consecutive seeds starting at ``seed`` are tried, and each source uses the closest fit.

    To mix by token count, set ``size_column`` to the column holding each document's count. Null
    and negative counts are treated as 0.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    draws: int = 32
    size_column: str | None = None

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.volume) < 0
            or min(self.max_repeats, self.draws) < 1
        ):
            raise ValueError(
                "a mixture needs weights and a volume from 0, and counts from 1"
            )

    def size(self) -> Column:
        """Return an expression for a document's contribution to its source's size."""
        if self.size_column is None:
            return word_count(sanitize_text())
        return F.greatest(F.col(name_sql(self.size_column)).cast("long"), F.lit(0))


def plan_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id, size, source_size, target, copies``. By default ``size`` is the word count,
    which is 0 for null text. A null source is treated like any other, and a source of size 0 gets
    a target of 0 and no copies. A row's sampling hash depends only on its id and text, so
    duplicate rows get the same copy count and results are deterministic regardless of
    partitioning. Other columns are ignored, and empty input produces an empty result.
    """
    plan_df = _with_copies(docs, F.struct("doc_id"), mixture)
    return plan_df.select("row.doc_id", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row of ``docs`` according to :func:`plan_copies`, keeping all columns."""
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _with_copies(docs, F.struct("*"), mixture)
        .select("row", explode_copies)
        .select("row.*")
    )


def _with_copies(docs: DataFrame, payload: Column, mixture: Mixture) -> DataFrame:
    rows = docs.select(
        payload.alias("row"),
        "source",
        mixture.size().alias("size"),
        F.xxhash64("doc_id", "text").alias("lot"),
    )
    with workspace(docs.sparkSession) as steps:
        sizes = steps.spool(rows.drop("row"))
        sources = steps.spool(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        rates = _compute_sampling_rates(
            steps.spool(_with_weights(sources, mixture.weights)), mixture
        )
        plan = steps.result(
            _select_best_seeds(join_on(sizes, rates, ["source"]), mixture)
        )
    return join_on(rows, plan, ["source"]).withColumn(
        "copies", _sample_copy_count(F.col("seed"))
    )


def _sample_copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    uniform = (
        F.pmod(F.xxhash64("lot", seed.cast("long")), F.lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    return base_copies + (uniform < F.col("rate") - base_copies).cast("long")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    single_group_df = sources.withColumn("corpus", F.lit(0))
    ranked_df = number_rows(
        single_group_df, ["corpus"], [source.isNull(), source], "rank"
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return ranked_df.select(*sources.columns, weight.alias("weight"))


def _compute_sampling_rates(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute targets and rates, iteratively redistributing excess budget to uncapped sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * mixture.max_repeats).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum(size) * float(mixture.volume) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (new_scale,) = sources.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if new_scale is None or new_scale <= scale:
            break
        scale = new_scale
    target = F.least(weight * scale, cap)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def _select_best_seeds(doc_rates: DataFrame, mixture: Mixture) -> DataFrame:
    seeds = F.explode(
        F.sequence(F.lit(mixture.seed), F.lit(mixture.seed + mixture.draws - 1))
    )
    group_cols = ["source", "source_size", "target", "rate"]
    sampled_size = F.sum(F.col("size") * _sample_copy_count(F.col("seed"))).alias(
        "taken"
    )
    trials = (
        doc_rates.withColumn("seed", seeds)
        .groupBy(*group_cols, "seed")
        .agg(sampled_size)
    )
    error = F.abs(F.col("taken") - F.col("target"))
    return trials.groupBy(*group_cols).agg(
        F.min_by("seed", F.struct(error, "seed")).alias("seed")
    )
