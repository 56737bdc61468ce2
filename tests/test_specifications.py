"""Validate query results against their SQL specifications, executed in DuckDB."""

import importlib

import numpy as np
import pytest

from speakerlake.queries import (
    SPECIFICATIONS,
    debate,
    media,
    packages,
    scores,
    load_specification,
)
from tests.compare import assert_rows_equal, collect_sorted_rows

SPECIFIED_QUERIES = {
    name: getattr(module, name)
    for name, path in sorted(SPECIFICATIONS.items())
    if hasattr(
        module := importlib.import_module(f"speakerlake.queries.{path.parent.name}"),
        name,
    )
}


@pytest.mark.parametrize("name", SPECIFIED_QUERIES)
def test_query_matches_sql_specification(spark, data_dir, duck, name):
    result = SPECIFIED_QUERIES[name](spark, data_dir)
    reference = duck.sql(load_specification(name))
    assert result.columns == reference.columns
    assert_rows_equal(result, reference.fetchall())


def assert_quantiles(estimates, values, probabilities, rank_error):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        nearest = min(values, key=lambda value: abs(value - estimate))
        assert nearest == pytest.approx(estimate, abs=1e-12)
        assert np.mean(np.array(values) < nearest) <= probability + rank_error
        assert np.mean(np.array(values) <= nearest) >= probability - rank_error


def test_sentence_length_quantiles_are_within_error_bounds(spark, data_dir, duck):
    sentences = duck.sql(load_specification("session_sentences")).filter(
        "length_ms IS NOT NULL"
    )
    lengths = dict(sentences.aggregate("instance, list(length_ms)").fetchall())
    rows = collect_sorted_rows(media.approx_sentence_lengths(spark, data_dir))
    counts = [
        (key, len(values), sum(ms < 500 for ms in values))
        for key, values in lengths.items()
    ]
    assert_rows_equal([row[:3] for row in rows], counts)
    for instance, _, _, *estimates in rows:
        assert_quantiles(estimates, lengths[instance], (0.1, 0.5, 0.9, 0.99), 0.005)


def test_confidence_quantiles_are_within_error_bounds(spark, data_dir, duck):
    votes = duck.sql(load_specification("vote_speakers"))
    grouped = votes.aggregate("scorer, best_label, list(confidence)")
    confidences = {
        (scorer, label): values for scorer, label, values in grouped.fetchall()
    }
    rows = collect_sorted_rows(scores.approx_confidence_quantiles(spark, data_dir))
    counts = [(*key, len(values)) for key, values in confidences.items()]
    assert_rows_equal([row[:3] for row in rows], counts)
    for scorer, label, _, *estimates in rows:
        assert_quantiles(estimates, confidences[scorer, label], (0.1, 0.5, 0.9), 0.01)


def test_speaker_centrality_matches_stationary_distribution(spark, data_dir, duck):
    edges = duck.sql(load_specification("interruptions")).fetchall()
    expected_rows = []
    for instance in {edge[0] for edge in edges}:
        instance_edges = [edge[1:4] for edge in edges if edge[0] == instance]
        speakers = sorted({speaker for edge in instance_edges for speaker in edge[:2]})
        counts = np.zeros((len(speakers), len(speakers)))
        for source, target, n in instance_edges:
            counts[speakers.index(source), speakers.index(target)] = n
        transitions = np.array(
            [row / row.sum() if row.any() else row + 1 / len(row) for row in counts]
        )
        ranks = np.linalg.matrix_power(0.85 * transitions + 0.15 / len(speakers), 512)[
            0
        ]
        n_received = counts.sum(axis=0).astype(int)
        expected_rows += [
            (instance, *row)
            for row in zip(speakers, ranks.tolist(), n_received.tolist())
        ]
    assert_rows_equal(debate.floor_centrality(spark, data_dir), expected_rows)


def test_fingerprints_match_if_and_only_if_file_sets_match(spark, data_dir, duck):
    reference = duck.sql(
        """SELECT top_hash, count(*), sum(size)::BIGINT, min(top_hash) OVER (
               PARTITION BY list((logical_key, size, sha256) ORDER BY logical_key))
           FROM package_files GROUP BY top_hash"""
    )
    result = packages.fingerprint_versions(spark, data_dir)
    assert_rows_equal(result.drop("fingerprint"), reference.fetchall())
    pairs = set(collect_sorted_rows(result.select("fingerprint", "same_as")))
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})
    assert all(len(bytes.fromhex(fingerprint)) == 32 for fingerprint, _ in pairs)
