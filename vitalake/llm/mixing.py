"""Upsample and downsample documents so that each source gets its target share of a training mix.

A source's sampling rate is its target divided by its size. Each of its documents is emitted ``floor(rate)`` times, and
once more with probability equal to the fractional part. Sampling uses a hash of ``doc_id`` and a seed, so it is
deterministic across reruns and task retries. Only DataFrame operations are used, and texts are not shuffled as long as
the rates are small enough to broadcast.

A null source is treated as a separate source, and a null or empty text has size 0. A source with zero size or without
a positive weight contributes nothing. Duplicate rows each count; rows with the same or a null ``doc_id`` get the same
random draw. Extra columns pass through regardless of their names, and empty input produces an empty mix.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.words import WORD_PATTERN
from vitalake.operators.frames import MaterializationScope, materialize
from vitalake.operators.lookup import lookup_join

SEEDS = tuple(range(16))
"""Sampling variance can leave a small source far from its target, so each source uses the seed with the least error."""


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources in code point order, nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*map(F.lit, weights))[position % len(weights)]


def plan_mix(
    sizes: DataFrame,
    weight: Column,
    total: float,
    max_repeats: float,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Compute the ``source_size``, ``target``, ``rate`` and ``seed`` of each source.

    ``sizes`` must have ``doc_id``, ``source`` and ``size``. A budget of ``total`` times the corpus size is allocated by
    ``weight``. Each source is capped at ``max_repeats`` times its own size, and the excess is redistributed by weight.
    """
    sizes = sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).alias("size"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    with MaterializationScope() as scope:
        rates = scope.save(_allocate_budget(weighted, total, max_repeats))
        seed_errors = [
            F.struct(
                F.abs(
                    F.sum(F.col("doc.size") * _num_copies(F.lit(seed)))
                    - F.col("target")
                ).alias("miss"),
                F.lit(seed).alias("seed"),
            )
            for seed in seeds
        ]
        best_seed = F.array_min(F.array(*seed_errors))["seed"].alias("seed")
        return materialize(
            _join_sampling_rates(sizes, rates).groupBy(*rates.columns).agg(best_seed)
        )


def emit_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per sampled copy, with the ``doc`` struct, its source's plan and a 1-based ``copy`` number.

    A document that is not sampled gets a single row with ``copy`` set to 0.
    """
    num_copies = _num_copies(F.col("seed"))
    return _join_sampling_rates(docs, plan).withColumn(
        "copy", F.explode(F.sequence(F.least(num_copies, F.lit(1)), num_copies))
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total: float,
    max_repeats: float,
    size: Column | None = None,
) -> DataFrame:
    """Resample ``docs`` to match the weighted source mix. Sizes are word counts unless ``size`` is given."""
    size = word_count("text") if size is None else size
    with MaterializationScope() as scope:
        plan = plan_mix(
            scope.save(docs.select("doc_id", "source", size.alias("size"))),
            weight,
            total,
            max_repeats,
        )
    return emit_copies(docs, plan).where("copy > 0").select("doc.*")


def _allocate_budget(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Allocate the budget by water-filling: each source gets a common level times its weight, up to its cap.

    Sources reach their caps in order of cap / weight. Each row computes a candidate level assuming only the preceding
    sources are capped, and the true level is the maximum of these. The unpartitioned windows hold one row per source.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_repeats)
    ).otherwise(0.0)
    ordered_window = Window.orderBy(F.try_divide(cap, "weight"), "source")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_total = F.coalesce(
        F.sum(cap).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    uncapped_weight = F.sum("weight").over(
        ordered_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    budget = F.sum("source_size").over(full_window) * total
    candidate_levels = sources.withColumn(
        "level", F.try_divide(budget - capped_total, uncapped_weight)
    )
    target = F.least(cap, F.max("level").over(full_window) * F.col("weight"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return candidate_levels.select(
        "source", "source_size", target.alias("target")
    ).withColumn("rate", rate)


def _join_sampling_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    keyed_docs = docs.select(F.struct("*").alias("doc"), join_key)
    return lookup_join(
        keyed_docs, rates.select(join_key, "*"), ["key"], probe=docs.select(join_key)
    ).drop("key")


def _num_copies(seed: Column) -> Column:
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc.doc_id", seed), 11) / 2.0**53
    base_copies = F.floor("rate")
    return base_copies + (uniform_draw < F.col("rate") - base_copies).cast("long")
