import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from speakerlake.llm import mixing, queries
from speakerlake.operators.joins import BROADCAST_LIMIT_CONF
from tests.compare import assert_rows_equal, explain_plan
from tests.llm import by_hand

SIZES = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_near_targets(groups: dict, targets: dict) -> None:
    for source, rows in groups.items():
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
        )
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6


def test_sampled_size_is_near_target_for_each_source(spark, corpus, texts):
    rows = queries.mix_sources(spark, corpus).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(n, len(by_hand.words(t))) for n, t in texts.items()],
    )
    groups = group_by_source(rows)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    assert all(row.source_size == sizes[row.source] for row in rows)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    assert_near_targets(
        groups, by_hand.mixing_targets(sizes, weights, sum(sizes.values()))
    )


def test_rates_are_exponentially_tilted_and_independent_of_physical_plan(
    spark, configure
):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["small", "steep", "steep", "unwanted", None]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(4, 1.3))) for n in range(3000)
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    epochs = {"hot": 0.5, "small": 9, "steep": 2.9, "unwanted": 0, None: 0.02}
    weights = {source: float(epochs[source] * size) for source, size in sizes.items()}
    fraction = (
        sum(min(epochs[source], 3) * size for source, size in sizes.items())
        / sizes.total()
    )

    def mix(sizes_df):
        weights_df = spark.createDataFrame(list(weights.items()), WEIGHTS)
        return (
            mixing.plan_mixture(sizes_df, weights_df, fraction)
            .assign(sizes_df)
            .collect()
        )

    mixed = mix(spark.createDataFrame(rows, SIZES))
    groups = group_by_source(mixed)
    targets = by_hand.mixing_targets(sizes, weights, fraction * sizes.total())
    assert_near_targets(groups, targets)
    for source, group in groups.items():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=1e-4
        )
        tilts = [
            math.log(row.rate) / row.size for row in group if 1e-9 < row.rate < 2.999
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    high_rate_rows = [row for row in groups["hot"] if row.rate > 0.8]
    assert sum(row.copies for row in high_rate_rows) == pytest.approx(
        sum(r.rate for r in high_rate_rows), rel=0.04
    )

    configure(
        {
            BROADCAST_LIMIT_CONF: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_rows_equal(
        mix(spark.createDataFrame(rows[::-1], SIZES).repartition(3)), mixed
    )


def test_apply_plan_replicates_full_rows_without_shuffle(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z"), (2, "a", None)]
    rows.append((3, None, "w " * 10))
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    docs = docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in ("size", "row", "copies"))
    )
    weights = spark.createDataFrame([("a", 1.0), ("absent", 1.0)], WEIGHTS)
    mixed = mixing.plan_mixture(mixing.measure_sizes(docs), weights).apply(docs)
    assert (
        mixed.columns == docs.columns
        and "Exchange hashpartitioning" not in explain_plan(mixed)
    )
    assert_rows_equal(mixed, [(*row, "mine", "mine", "mine") for row in 3 * rows[:3]])

    sizes = mixing.measure_sizes(docs.limit(0))
    plan = mixing.plan_mixture(sizes, mixing.assign_cyclic_weights(sizes, [1]))
    assert plan.apply(docs.limit(0)).isEmpty()
