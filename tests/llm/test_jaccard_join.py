import random
from itertools import pairwise

import numpy as np
import pytest

from speakerlake.llm import linking, queries
from speakerlake.llm.jaccard_join import jaccard_components, make_prefix_filter
from speakerlake.llm.shingle_sets import JaccardThreshold
from speakerlake.operators.joins import BROADCAST_LIMIT_CONF
from tests.compare import assert_rows_equal
from tests.llm import by_hand
from tests.llm.made_up import mutate_text, make_prose, make_templated_pages


def expected_components(texts: dict, width: int = 5, percent: int = 80) -> list[tuple]:
    return [row[:3] for row in by_hand.connected_components(texts, width, percent)]


def test_components_match_all_pairs_reference(spark, corpus, texts):
    assert_rows_equal(
        queries.similar_documents(spark, corpus), expected_components(texts)
    )


def test_links_clusters_transitive_chains_and_exact_duplicates(documents, configure):
    configure({BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    base = make_prose(1, 200, 200)
    passage = make_prose(2, 60, 60)
    words = make_prose(3, 600, 600).split()
    near_duplicates = [mutate_text(base, n, 2 + n % 4) for n in range(150)]
    shared_prefix_texts = [
        f"{passage} {make_prose(n, 3 + n % 14)}" for n in range(100, 200)
    ]
    chain = [" ".join(words[i : i + 100]) for i in range(0, 500, 10)]
    texts = dict(
        enumerate(
            near_duplicates + shared_prefix_texts + chain + 40 * [near_duplicates[-1]]
        )
    )
    assert_rows_equal(
        jaccard_components(documents(texts.items()), block_members=16),
        expected_components(texts),
    )


@pytest.mark.parametrize("percent", [5, 80])
def test_pairs_exactly_at_the_threshold_are_linked(documents, percent):
    rng, texts = random.Random(0), []
    for n in range(200):
        words = [f"{n}w{k}" for k in range(20 * rng.randint(1, 4))]
        n_differing = len(words) * (100 - percent) // 100 + n % 2
        offset = rng.choice([0, rng.randint(0, n_differing)])
        texts += [
            " ".join(words[offset:]),
            " ".join(words[: len(words) - n_differing + offset]),
        ]
    components = jaccard_components(
        documents(enumerate(texts)), JaccardThreshold(1, percent)
    )
    linked = components.where("doc_id != component_id").select("doc_id", "component_id")
    assert_rows_equal(linked, [(n + 1, n) for n in range(0, 400, 4)])


def test_pages_sharing_only_a_template_are_not_compared(documents, monkeypatch):
    original_compare = linking._compare
    tile_row_counts = []

    def compare_spy(tiles, matcher):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, matcher)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    texts = dict(enumerate(make_templated_pages(600)))
    assert_rows_equal(
        jaccard_components(documents(texts.items())), expected_components(texts)
    )
    assert sum(tile_row_counts) == 2 * 600 // 50


def test_each_additional_ordering_prunes_more_candidates():
    # Each pair of consecutive texts shares one short passage.
    texts = [
        f"{make_prose(1000 + n // 2, 8)} {make_prose(n, 60)}".encode()
        for n in range(600)
    ]
    candidate_counts = [
        sum(len(prefix_filter(i, np.array([i + 1]))) for i in range(0, len(texts), 2))
        for prefix_filter in (
            make_prefix_filter(texts, JaccardThreshold(), n_orders)
            for n_orders in range(4)
        )
    ]
    assert candidate_counts[0] == 300 and all(
        curr < 0.7 * prev for prev, curr in pairwise(candidate_counts)
    )


def test_handles_edge_case_rows(documents):
    text_a = make_prose(1, 100)
    text_b = make_prose(2, 100)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b + " x"),
        (4, None),
        (5, " "),
    ]
    docs = documents([*rows, (None, text_a)], "node", "payload", "root", "n_shingles")
    expected = [
        (1, 96, 1),
        (1, 96, 1),
        (2, 96, 1),
        (3, 96, 1),
        (3, 97, 1),
        (4, 0, 4),
        (5, 0, 5),
    ]
    assert_rows_equal(jaccard_components(docs), expected)
    assert jaccard_components(documents([])).isEmpty()
