"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. Among all rates capped at
`max_copies` that meet every source's target word count, those closest to 1 in relative entropy are

    rate = min(max_copies, exp(tilt * size))

with one tilt per source, the Lagrange multiplier of its constraint (Hainmueller, "Entropy Balancing
for Causal Effects", 2012). Long documents therefore absorb most of the adjustment, and few
documents are repeated or dropped. Newton's method solves the convex dual for the tilts, and order
sampling rounds the rates to integer copy counts. The plan has one row per source, so it can be
applied without shuffling any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speakerlake.llm import spans
from speakerlake.llm.tasks import convert, sanitize_text
from speakerlake.operators.joins import broadcast_if_small, checkpoint_with_metrics
from speakerlake.operators.ranking import with_row_number
from speakerlake.scratch import checkpoint, checkpoint_and_observe, scratch_table

MAX_COPIES = 3

# Relative convergence tolerance for Newton's method; the rounding step absorbs the residual error.
_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan. `sources` has the columns `(source, source_size, target, tilt, cutoff)`."""

    sources: DataFrame
    max_copies: int
    seed: int

    def assign(self, doc_sizes: DataFrame) -> DataFrame:
        """Add `source_size`, `target`, `rate`, `copies` and `taken` to `measure_sizes` output.

        `taken` is the number of words sampled, and its total per source is within half a document
        of the target. Empty documents get no copies. Rows with the same id and size get the same
        number of copies, so they count as one document for that bound.
        """
        prioritized = _with_sampling_priority(
            _join_on_source(doc_sizes, self.sources), self.max_copies, self.seed
        )
        copies = F.expr("whole + int(coalesce(priority <= cutoff, false))")
        assigned = prioritized.withColumns(
            {"copies": copies, "taken": copies * F.col("size")}
        )
        return assigned.select(
            *doc_sizes.columns, "source_size", "target", "rate", "copies", "taken"
        )

    def apply(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return the resampled corpus, with each row of `docs` repeated according to the plan."""
        sized_docs = docs.select(F.struct("*").alias("row"), *_size_columns(size))
        resampled = self.assign(sized_docs).select(
            "row", F.expr("explode(array_repeat(0, int(copies)))")
        )
        return resampled.select("row.*")


def word_count(text: Column | str) -> Column:
    return convert(
        lambda texts: pa.array(np.diff(spans.words(texts).bounds)),
        "bigint",
        sanitize_text(text),
    )


def measure_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize `(doc_id, source, size)` per row. Size defaults to word count; null becomes 0."""
    return scratch_table(docs.select(*_size_columns(size)))


def assign_cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, cycling `pattern` over sources in code point order, nulls last."""
    sources = doc_sizes.select("source").distinct().withColumn("everything", F.lit(0))
    order_by = [F.col("source").asc_nulls_last()]
    ranked = with_row_number(checkpoint(sources), ["everything"], order_by, "position")
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    pattern_index = ((F.col("position") - 1) % len(pattern)).cast("int")
    return ranked.select("source", weights[pattern_index].alias("weight"))


def plan_mixture(
    doc_sizes: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of `size_ratio` times the total size, allocated by `(source, weight)`.

    Each target is capped at `max_copies` times its source's size, and the excess is redistributed
    to the other sources by weight. Null is treated as a regular source, and sources without a
    positive weight are excluded from the mixture. The result is deterministic for the same rows and
    seed, regardless of partitioning.
    """
    histogram = scratch_table(doc_sizes.groupBy("source", "size").count())
    source_stats = histogram.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr("min(nullif(size, 0)) AS least_size"),
        F.expr(
            "try_divide(sum(double(size) * size * count), sum(size * count)) AS typical_size"
        ),
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_sources = scratch_table(
        _join_on_source(source_stats, weights, "left").fillna(0, "weight")
    )
    tilts = _solve_dual(
        histogram,
        _with_target_sizes(weighted_sources, size_ratio, max_copies),
        max_copies,
    )
    cutoffs = _compute_priority_cutoffs(
        _with_sampling_priority(
            _join_on_source(doc_sizes, broadcast_if_small(tilts)), max_copies, seed
        )
    )
    plan = _join_on_source(tilts, cutoffs, "left").drop("remainder")
    return MixturePlan(broadcast_if_small(plan), max_copies, seed)


def _size_columns(size: Column | None) -> list[Column | str]:
    size = (
        word_count("text")
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    return ["doc_id", "source", size.alias("size")]


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    sources = sources.withColumnRenamed("source", "same_source")
    return df.join(sources, F.expr("source <=> same_source"), how).drop("same_source")


def _with_target_sizes(
    sources: DataFrame, size_ratio: float, max_copies: int
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until no new source is capped."""
    cap = f"{max_copies}D * source_size"
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = f"weight > 0 AND weight * {words_per_weight!r}D >= {cap}"
        n_capped, next_words_per_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"try_divide({size_ratio!r}D * sum(source_size) - sum(if({is_capped}, {cap}, 0)), "
            f"sum(if({is_capped}, 0, weight)))",
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.withColumn(
                "target", F.expr(f"least(weight * {words_per_weight!r}D, {cap})")
            )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _solve_dual(histogram: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's `tilt` and the `remainder` of its target after flooring the rates.

    A single aggregation over the size histogram gives the dual's gradient (expected words minus the
    target) and its diagonal Hessian. A Newton step that leaves the bracketing interval falls back
    to bisection.
    """
    # A source that is dropped or fully upsampled is initialized at its final tilt.
    log_ratio = "coalesce(ln(try_divide(target, source_size)), -1000D)"
    tilt_bound = f"{log_ratio} / coalesce(least_size, 1)"
    is_at_bound = f"target = 0 OR target >= {max_copies}D * source_size"
    is_unconverged = f"abs(gradient) > {_TOLERANCE}D * target"
    static_cols = ["source", "source_size", "target"]
    state, metrics = checkpoint_with_metrics(
        sources.selectExpr(
            *static_cols,
            f"if({is_at_bound}, {tilt_bound}, {log_ratio} / typical_size) AS tilt",
            f"least({tilt_bound}, 0) AS low",
            f"greatest({tilt_bound}, 0) AS high",
        )
    )
    join_hint = "broadcast" if metrics["small"] else "merge"
    for _ in range(_MAX_NEWTON_STEPS):
        rates = _join_on_source(histogram, state.hint(join_hint)).withColumn(
            "rate", _rate(max_copies)
        )
        derivatives, metrics = checkpoint_and_observe(
            rates.groupBy(*state.columns).agg(
                F.expr("sum(count * size * rate) - target AS gradient"),
                F.expr(
                    f"sum(if(rate < {max_copies}, count * size * rate * size, 0)) AS hessian"
                ),
                F.expr("target - sum(count * size * floor(rate)) AS remainder"),
            ),
            n_open=f"count_if({is_unconverged})",
        )
        if not metrics["n_open"]:
            return derivatives.select(*static_cols, "tilt", "remainder")
        bracketed = derivatives.withColumns(
            {
                "low": F.expr("if(gradient < 0, tilt, low)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
                "newton": F.expr("tilt - try_divide(gradient, hessian)"),
            }
        )
        next_tilt = "if(newton > low AND newton < high, newton, (low + high) / 2)"
        state = bracketed.selectExpr(
            *static_cols,
            f"if({is_unconverged}, {next_tilt}, tilt) AS tilt",
            "low",
            "high",
        )
    raise ArithmeticError(f"The tilts did not settle in {_MAX_NEWTON_STEPS} steps.")


def _rate(max_copies: int) -> Column:
    return F.expr(f"if(size = 0, 0D, least({max_copies}D, exp(tilt * size)))")


def _with_sampling_priority(df: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Add each document's `rate`, its integer part `whole`, and its `priority` for an extra copy.

    The priority is null for integer rates. Sampling in priority order selects each document with a
    probability approximately equal to the fractional part of its rate (Rosén, "On sampling with
    probability proportional to size", 1997).
    """
    uniform = f"((shiftrightunsigned(xxhash64(bigint(doc_id), {seed}), 12) + 0.5D) / {1 << 52})"
    priority = f"try_divide({uniform} * (1 - (rate - whole)), (1 - {uniform}) * (rate - whole))"
    return (
        df.withColumn("rate", _rate(max_copies))
        .withColumn("whole", F.floor("rate"))
        .withColumn("priority", F.expr(priority))
    )


def _compute_priority_cutoffs(prioritized_docs: DataFrame) -> DataFrame:
    """Find the largest priority at which an extra copy moves each source closer to its target.

    Documents are range-partitioned so that a large source is spread across many tasks. Only its
    per-partition totals are shuffled to a single task.
    """
    partitioned = scratch_table(
        prioritized_docs.where("priority IS NOT NULL")
        .select("source", "priority", "size", "remainder")
        .repartitionByRange("source", "priority")
        .select(
            "*",
            F.struct("source", F.spark_partition_id().alias("number")).alias("stretch"),
        )
    )
    source_window = Window.partitionBy("stretch.source").orderBy("stretch.number")
    offsets = (
        partitioned.groupBy("stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            "stretch",
            (F.sum("size").over(source_window) - F.col("size")).alias("offset"),
        )
    )
    partition_window = Window.partitionBy("stretch").orderBy("priority")
    tied_size = F.sum("size").over(
        partition_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    midpoint = F.col("offset") + F.sum("size").over(partition_window) - tied_size / 2
    cumulative = partitioned.join(broadcast_if_small(offsets), "stretch").withColumn(
        "midpoint", midpoint
    )
    selected = cumulative.where("midpoint <= remainder")
    return selected.groupBy("source").agg(F.max("priority").alias("cutoff"))
