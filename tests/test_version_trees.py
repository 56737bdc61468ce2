"""Tests for the Merkle trees used to identify and diff versions."""

from itertools import groupby

from pyspark.sql import functions as F

from speakerlake.operators.hash_trees import (
    fingerprint,
    compute_fingerprint,
    build_tree_levels,
)
from speakerlake.operators.joins import Demand
from speakerlake.plans.version_trees import VersionTrees
from speakerlake.session import local_table, single_row_df
from speakerlake.sources.store import PackageStore
from tests.by_hand import sha256
from tests.compare import assert_rows_equal, collect_sorted_rows, scan_metric


def create_manifest_df(spark, n_files: int):
    columns = (
        "'clips/é' || id AS logical_key",
        "id AS size",
        "sha2(string(id), 256) AS sha256",
    )
    return spark.range(n_files).selectExpr(*columns)


def compute_expected_root_hash(entries: list[tuple]) -> str:
    def hash_subtree(children: list[tuple[str, str]], depth: int) -> str:
        if depth < 3:
            groups = groupby(children, lambda leaf: leaf[0][2 * depth : 2 * depth + 2])
            children = [
                (digits, hash_subtree(list(group), depth + 1))
                for digits, group in groups
            ]
        return sha256(
            f"{depth}{''.join(name + digest for name, digest in children)}".encode()
        )

    leaves = [
        (sha256(key.encode()), sha256(f"{size}:{digest}".encode()))
        for key, size, digest in entries
    ]
    return hash_subtree(sorted(leaves), 0)


def test_root_hash_matches_reference_regardless_of_order_and_partitioning(spark):
    manifest_df = create_manifest_df(spark, 20_000)
    entries = collect_sorted_rows(manifest_df)
    expected_hash = compute_expected_root_hash(entries)
    assert compute_fingerprint(entries) == expected_hash and compute_fingerprint(
        []
    ) == compute_expected_root_hash([])
    for repartitioned_df in (
        manifest_df.coalesce(1),
        manifest_df.orderBy(F.desc("sha256")).repartition(13),
    ):
        assert_rows_equal(
            fingerprint(repartitioned_df), [(20_000, sum(range(20_000)), expected_hash)]
        )
    max_fanouts = [
        level.agg(F.max(F.size("children"))).first()[0]
        for level in build_tree_levels(manifest_df)
    ]
    assert 2 <= max_fanouts[0] <= 3 and max(max_fanouts) == 256


def test_add_and_diff_process_only_ancestors_of_changed_files(
    spark, tmp_path, monkeypatch, configure
):
    old_df = create_manifest_df(spark, 20_000)
    trees = VersionTrees(spark, str(tmp_path))
    updated_hash = F.expr("if(size = 7, 'other', sha256)")
    new_df = (
        create_manifest_df(spark, 20_001)
        .where("size != 3")
        .withColumn("sha256", updated_hash)
    )
    trees.add(old_df.withColumn("top_hash", F.lit("old")))
    n_nodes = trees.nodes.read().count()
    trees.add(
        old_df.selectExpr("*", "'old' top_hash").union(new_df.selectExpr("*", "'new'"))
    )
    assert (
        trees.nodes.read().count() - n_nodes <= 1 + 3 * 3
        and trees.roots.read().count() == 2
    )

    scans, pruned = [], Demand.pruned
    monkeypatch.setattr(
        Demand, "pruned", lambda *args: scans.append(pruned(*args)) or scans[-1]
    )
    diff_df = trees.diff(single_row_df(spark, previous_hash="old", top_hash="new"))
    expected_changes = [
        (3, "removed", 3, None),
        (7, "changed", 7, 7),
        (20_000, "added", None, 20_000),
    ]
    assert_rows_equal(
        diff_df,
        [("old", "new", f"clips/é{n}", *change) for n, *change in expected_changes],
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert 0 < sum(scan_metric(scan, "numOutputRows") for scan in scans) < n_nodes / 5


def test_diff_stored_compares_published_versions(spark, tmp_path):
    store = PackageStore(spark, f"{tmp_path}/store")
    schema = "logical_key string, content binary"
    versions = [[], [("a", b"1"), ("b", b"22")], [("a", b"1"), ("b", b"22")]]
    empty_hash, full_hash, _ = (
        store.publish_one(local_table(spark, files, schema), "p", "-")
        for files in versions
    )
    diff_df = VersionTrees(spark, f"{tmp_path}/trees").diff_stored(
        store, "p", full_hash, empty_hash
    )
    assert_rows_equal(
        diff_df.select("logical_key", "change"), [("a", "removed"), ("b", "removed")]
    )


def test_diff_excludes_version_hashes_from_node_lookups(spark, tmp_path, monkeypatch):
    old_hash = sha256(b"old")
    new_hash = sha256(b"new")
    trees = VersionTrees(spark, str(tmp_path))
    old_df = create_manifest_df(spark, 30).withColumn("top_hash", F.lit(old_hash))
    trees.add(
        old_df.union(
            create_manifest_df(spark, 32).withColumn("top_hash", F.lit(new_hash))
        )
    )
    lookup_dfs, pruned = [], Demand.pruned
    monkeypatch.setattr(
        Demand, "pruned", lambda *args: lookup_dfs.append(args[0].rows) or pruned(*args)
    )
    diff_df = trees.diff(
        single_row_df(spark, previous_hash=old_hash, top_hash=new_hash)
    )
    assert_rows_equal(
        diff_df,
        [(old_hash, new_hash, f"clips/é{n}", "added", None, n) for n in (30, 31)],
    )
    lookup_values = {
        value for df in lookup_dfs for row in collect_sorted_rows(df) for value in row
    }
    assert len(lookup_dfs) == 4 and not lookup_values & {old_hash, new_hash}
