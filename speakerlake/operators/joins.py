"""Skew-tolerant joins that minimize shuffling of file contents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from speakerlake.scratch import checkpoint_and_observe

# Session config keys and their defaults: the maximum in-memory size to broadcast, in bytes,
# and the maximum number of rows per key that a single task handles.
BROADCAST_LIMIT_CONF = "spark.speakerlake.broadcastLimitBytes"
HOT_KEY_ROWS_CONF = "spark.speakerlake.hotKeyRows"
_CONF_DEFAULTS = {BROADCAST_LIMIT_CONF: 64 << 20, HOT_KEY_ROWS_CONF: 50_000}

# Row limits for the two helper tables that are broadcast without a size check.
_FILTER_SLOTS = 1 << 22
_MAX_HOT_KEYS = 1 << 16

# Maximum number of keys to push down to a scan as a filter.
_MAX_PUSHDOWN_KEYS = 1000

# Salt buckets are hash-partitioned across tasks, so keep them small enough for several per task.
_SALT_BUCKETS_PER_TASK = 8


def checkpoint_with_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Checkpoint `df`, observing `n_rows` and whether it is `small` enough to broadcast."""
    row_bytes = " + ".join(
        _estimate_bytes_expr(f"`{f.name}`", f.dataType) for f in df.schema
    )
    return checkpoint_and_observe(
        df,
        n_rows="count(1)",
        small=f"coalesce(sum({row_bytes}), 0) <= {get_int_conf(df, BROADCAST_LIMIT_CONF)}",
        **metrics,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure `df` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    df, observed = checkpoint_with_metrics(df)
    return df.hint("broadcast" if observed["small"] else "merge")


def allow_skew_join(agg_df: DataFrame) -> DataFrame:
    """Enable AQE skew handling for joins to `agg_df` on its grouping key.

    AQE splits a skewed join only if both sides come directly from a shuffle, and an aggregate
    that is already partitioned by the join key would not be shuffled again.
    """
    return agg_df.hint("rebalance")


def left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on a string `key`, salting null keys so they do not all land in one partition."""
    salted_key = F.coalesce(key, F.xxhash64(*df.columns).cast("string"))
    condition = (salted_key == F.col("_key")) & F.col(key).isNotNull()
    return df.join(lookup_df.withColumnRenamed(key, "_key"), condition, "left").drop(
        "_key"
    )


def build_pushdown_filter(column: str, keys_df: DataFrame, n_keys: int) -> Column:
    """Build a pushdown predicate that accepts every value in the single-column `keys_df`.

    `n_keys` is its row count. With too many keys to skip any data, the predicate is always true.
    """
    if n_keys > _MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    # Building the list as SQL text takes one JVM call instead of one per key.
    hex_keys = sorted(
        {key.encode().hex() for (key,) in keys_df.collect() if key is not None}
    )
    in_list = ", ".join(f"string(X'{hex_key}')" for hex_key in hex_keys)
    return F.expr(f"{column} IN ({in_list})" if hex_keys else "false")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` is not in `keys_df` at scan time, with no false negatives.

    Like a Bloom filter, it hashes keys into a fixed number of slots to bound the broadcast size.
    """
    slot = F.expr(f"pmod(xxhash64({key}), {_FILTER_SLOTS})")
    slots_df = keys_df.select(slot.alias("_slot")).distinct()
    return df.join(F.broadcast(slots_df), slot == F.col("_slot"), "left_semi")


def keep_listed(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows of `df` that match a row of `keys_df` on all of its columns.

    Avoids shuffling `df` if either `keys_df` or the set of unmatched keys is small.
    """
    key = keys_df.columns
    df = df.dropna(subset=key)
    keys_df, observed = checkpoint_with_metrics(keys_df)
    if observed["small"]:
        return df.join(F.broadcast(keys_df), key, "left_semi").select(df.columns)
    unmatched_df, observed = checkpoint_with_metrics(
        df.select(key).distinct().join(keys_df, key, "left_anti")
    )
    strategy = "broadcast" if observed["small"] else "shuffle_hash"
    return df.join(unmatched_df.hint(strategy), key, "left_anti").select(df.columns)


class Demand:
    """Joins narrow lookup rows to large payload rows (files, audio) on `key`.

    Spark picks join strategies and detects skew by on-disk size, which is misleading here: audio
    decompresses to many times its size, and a narrow row is expensive once joined to its file. The
    lookup rows are therefore checkpointed and measured, along with any SQL aggregates in `metrics`.
    `cost` is the work per lookup row, in audio chunks.
    """

    def __init__(self, df: DataFrame, key: str, cost: int = 1, **metrics: str):
        self.key = key
        self.rows, self.observed = checkpoint_with_metrics(df, **metrics)
        self.count: int = self.observed["n_rows"]
        self._task_rows = max(
            1, get_int_conf(df, HOT_KEY_ROWS_CONF) // cost, self.count // _MAX_HOT_KEYS
        )

    @property
    def is_light(self) -> bool:
        """Whether a join is guaranteed to broadcast the lookup rows and not shuffle the payload."""
        return self.observed["small"] and self.count <= self._task_rows

    def pruned(self, payload_df: DataFrame) -> DataFrame:
        """Push the lookup keys down to the scan of `payload_df`, if there are few enough."""
        return payload_df.where(
            build_pushdown_filter(self.key, self.rows.select(self.key), self.count)
        )

    def join(
        self,
        payload_df: DataFrame,
        also_on: Sequence[str] = (),
        split: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Inner join with `payload_df`, optionally parsing or chunking matching rows with `split`.

        A small lookup is broadcast, so the payload is not shuffled. Otherwise the matching payload
        rows are shuffled once, and hot keys are salted across several tasks.
        """
        join_keys = [self.key, *also_on]
        if self.is_light and split is None:
            return payload_df.join(F.broadcast(self.rows), join_keys)
        if self.observed["small"]:
            payload_df = payload_df.join(F.broadcast(self.rows), self.key, "left_semi")
        else:
            payload_df = prefilter_by_keys(payload_df, self.rows, self.key)
        payload_df = split(payload_df) if split else payload_df
        salt_counts = self._lanes_of_hot_keys(join_keys)
        if salt_counts is None and self.observed["small"]:
            return payload_df.join(F.broadcast(self.rows), join_keys)

        lookup_df = self.rows
        if salt_counts is not None:

            def add_salt(df: DataFrame, salt: Column) -> DataFrame:
                joined_df = df.join(
                    F.broadcast(salt_counts),
                    F.xxhash64(*join_keys) == F.col("_hot"),
                    "left",
                )
                return joined_df.select(*df.columns, salt.alias("_lane"))

            n_salts = F.coalesce("_lanes", F.lit(1))
            lookup_df = add_salt(
                lookup_df, F.pmod(F.xxhash64(*lookup_df.columns), n_salts)
            )
            payload_df = add_salt(
                payload_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            join_keys = [*join_keys, "_lane"]

        # Scale the partition count with the workload, which also keeps each hash table small.
        n_cores = lookup_df.sparkSession.sparkContext.defaultParallelism
        lookup_df = lookup_df.repartition(
            max(n_cores, self.count // self._task_rows), *join_keys
        )
        return payload_df.join(lookup_df.hint("shuffle_hash"), join_keys).drop("_lane")

    def left_join(
        self,
        payload_df: DataFrame,
        also_on: Sequence[str] = (),
        split: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Like `join`, but keep unmatched lookup rows. Finding them reads only the join keys."""
        join_keys = [self.key, *also_on]
        unmatched_df = self.rows.join(
            payload_df.select(join_keys), join_keys, "left_anti"
        )
        return self.join(payload_df, also_on, split).unionByName(
            unmatched_df, allowMissingColumns=True
        )

    def _lanes_of_hot_keys(self, join_keys: Sequence[str]) -> DataFrame | None:
        """Return the salt count (`_lanes`) per hot join key hash (`_hot`); None if no `key` is hot.

        A `key` can be hot even if none of its composite keys is. It then needs a shuffle, not salt.
        """
        if self.count <= self._task_rows:
            return None
        hashes = self.rows.dropna(subset=self.key).select(
            F.xxhash64(self.key), F.xxhash64(*join_keys)
        )
        salt_counts, observed = checkpoint_and_observe(
            hashes.toDF("_key", "_hot")
            .rollup("_key", "_hot")
            .count()
            .where(f"_key IS NOT NULL AND count > {self._task_rows}")
            .groupBy("_hot")
            .agg(
                F.ceil(F.max("count") * _SALT_BUCKETS_PER_TASK / self._task_rows).alias(
                    "_lanes"
                )
            ),
            n_keys="count(1)",
        )
        return salt_counts if observed["n_keys"] else None


def _estimate_bytes_expr(value_expr: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_bytes_expr(f"{value_expr}.`{f.name}`", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _estimate_bytes_expr("item", data_type.elementType)
        return f"coalesce(aggregate({value_expr}, 16L, (so_far, item) -> so_far + {item_bytes}), 8L)"
    return "8L"


def get_int_conf(df: DataFrame, name: str) -> int:
    """Read one of this module's session configs as an integer, falling back to its default."""
    return int(df.sparkSession.conf.get(name, str(_CONF_DEFAULTS[name])))
