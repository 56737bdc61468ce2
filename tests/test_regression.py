"""Tests for logistic regression with clustered standard errors against a dense-matrix reference."""

import numpy as np
import pytest

from speakerlake.operators.regression import fit_logistic
from speakerlake.queries import debate, load_specification
from tests.compare import assert_rows_equal, collect_sorted_rows

OBSERVATIONS_SCHEMA = "cluster string, terms array<string>, outcome boolean"


def assert_valid_fit(estimates_df, observations: list[tuple]) -> None:
    """Assert a zero objective gradient at the coefficients and matching sandwich standard errors."""
    rows = collect_sorted_rows(estimates_df)
    assert_rows_equal(
        [row[:1] for row in rows], {(t,) for _, terms, _ in observations for t in terms}
    )
    if not rows:
        return
    term_names, n_observations, n_positive, coefficients, std_errors = zip(*rows)
    x = np.array(
        [[name in terms for name in term_names] for _, terms, _ in observations], float
    )
    clusters = np.array([o[0] for o in observations])
    y = np.array([o[2] for o in observations])
    assert n_observations == tuple(x.sum(axis=0)) and n_positive == tuple(y @ x)
    p = 1 / (1 + np.exp(-x @ coefficients))
    assert (y - p) @ x == pytest.approx(coefficients, abs=1e-8)
    inv_hessian = np.linalg.inv(np.eye(len(term_names)) + x.T * (p * (1 - p)) @ x)
    scores = np.array(
        [((y - p) * (clusters == cluster)) @ x for cluster in set(clusters)]
    )
    assert std_errors == pytest.approx(
        np.sqrt(np.diag(inv_hessian @ scores.T @ scores @ inv_hessian))
    )


def test_interruption_odds_fit_handovers_between_roster_members(
    spark, data_dir, expected, duck
):
    members = {
        (member.instance, member.label): member
        for member in expected.rows("speaker_roster")
    }
    observations = []
    for instance, session_id, *labels, cut_ms in duck.sql(
        load_specification("handovers")
    ).fetchall():
        speakers = dict(
            zip(("from", "to"), (members.get((instance, label)) for label in labels))
        )
        if all(speakers.values()):
            terms = {
                f"{side}_gender={member.gender or 'unknown'}"
                for side, member in speakers.items()
            }
            terms |= {
                f"{side}_office={member.office or 'unknown'}"
                for side, member in speakers.items()
            }
            terms = {
                term
                for term in terms
                if not term.endswith(("gender=man", "office=member"))
            }
            observations.append((session_id, {"intercept", *terms}, cut_ms is not None))
    assert_valid_fit(debate.interruption_odds(spark, data_dir), observations)


@pytest.mark.parametrize("n_rows", [0, 900])
def test_fit_handles_perfect_separation_and_collinear_terms(spark, n_rows):
    observations = [
        (
            f"cluster {n % 3 and n % 11}",
            ["one", *["sure", "twin"] * (n % 4 == 0)],
            n % 4 == 0,
        )
        for n in range(n_rows)
    ]
    assert_valid_fit(
        fit_logistic(spark.createDataFrame(observations, OBSERVATIONS_SCHEMA)),
        observations,
    )
