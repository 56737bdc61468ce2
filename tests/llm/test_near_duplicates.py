import numpy as np
import pyarrow as pa
import pytest

from speakerlake.llm import linking, queries
from speakerlake.llm.linking import (
    components_of,
    link_within_groups,
    find_spanning_links,
)
from speakerlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    sign,
)
from speakerlake.llm.shingle_sets import overlap_matcher
from speakerlake.operators.joins import BROADCAST_LIMIT_CONF
from tests.compare import assert_rows_equal
from tests.llm import by_hand
from tests.llm.made_up import mutate_text, make_prose, make_templated_pages


def test_groups_match_all_pairs_reference(spark, corpus, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, corpus),
        by_hand.connected_components(texts, width=2),
    )


def test_no_missed_links_in_large_clusters_near_threshold(documents, configure):
    configure({BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    base = make_prose(1, 200, 200)
    prefix = make_prose(2, 60, 60)
    words = make_prose(3, 600, 600).split()
    variants = [mutate_text(base, n, 2 + n % 4) for n in range(150)]
    prefixed_texts = [f"{prefix} {make_prose(n, 3 + n % 14)}" for n in range(100, 200)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 500, 10)]
    texts = dict(enumerate(variants + prefixed_texts + chain + 40 * [variants[-1]]))
    groups = find_near_duplicate_groups(
        documents(texts.items()), SimilarityConfig(block_members=16)
    )
    expected = by_hand.connected_components(texts, width=5)
    assert_rows_equal(groups, expected)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 200


@pytest.fixture
def n_copied(monkeypatch) -> list[int]:
    """Record how many texts are replicated into tiles at each candidate verification step."""
    original_compare, counts = linking._compare, []

    def compare_spy(tiles, matcher):
        if matcher.func is overlap_matcher:
            counts.append(tiles.count())
        return original_compare(tiles, matcher)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    return counts


def test_replication_is_linear_for_templated_pages(documents, n_copied):
    texts = dict(enumerate(make_templated_pages(600)))
    groups = find_near_duplicate_groups(
        documents(texts.items()), SimilarityConfig(block_members=16)
    )
    expected = by_hand.connected_components(texts, width=5)
    assert_rows_equal(groups, expected)
    assert 0 < sum(not is_canonical for *_, is_canonical in expected) < 100
    assert sum(n_copied) < 3 * len(texts)


def test_replication_is_linear_for_chain_of_overlapping_versions(documents, n_copied):
    # Similarity to the previous version alternates between just above and just below the threshold.
    words = make_prose(1, 9000, 9000).split()
    starts = [offset + step for offset in range(0, 8800, 22) for step in (0, 10)]
    ids = np.random.default_rng(0).permutation(len(starts)).tolist()
    texts = {
        doc_id: " ".join(words[start : start + 100])
        for doc_id, start in zip(ids, starts)
    }
    groups = find_near_duplicate_groups(
        documents(texts.items()), SimilarityConfig(block_members=16)
    )
    assert_rows_equal(
        groups, by_hand.connected_components(dict(sorted(texts.items())), width=5)
    )
    assert groups.where("kept").count() == len(texts) // 2
    assert sum(n_copied) < 8 * len(texts)


def test_finds_single_match_across_distant_blocks(spark):
    def equality_matcher(payloads):
        return lambda index, candidates: np.array(
            [payloads[k] == payloads[index] for k in candidates]
        )

    rows = [(0, n, b"%d" % (n % 97 if n < 100 else -1)) for n in range(130)]
    members = spark.createDataFrame(rows, "group bigint, node bigint, payload binary")
    expected = [(97, 0), (98, 1), (99, 2), *((n, 100) for n in range(101, 130))]
    assert_rows_equal(
        link_within_groups(members, equality_matcher, block_members=4), expected
    )


def test_duplicates_need_one_comparison_each():
    compared = []

    def match_all(index, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert (
        len(list(find_spanning_links(np.arange(500), match_all)))
        == len(compared)
        == 499
    )


def test_connected_components_span_multiple_tasks(spark):
    nodes = np.random.default_rng(0).permutation(60).tolist()
    links = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (71, 70)], "a bigint, b bigint"
    )
    expected = [(71, 70), *((n, 0) for n in range(1, 60))]
    assert_rows_equal(components_of(links, links_per_task=8), expected)


def test_similarity_threshold_is_inclusive():
    texts = [b"a b c d e", b"A b c d e f", b"a b c d e f g"]
    matcher = overlap_matcher(texts, SimilarityConfig(shingle_words=2))
    assert matcher(0, np.array([1, 2])).tolist() == [True, False]


def test_minhash_collisions_at_threshold_are_binomial():
    config = SimilarityConfig(shingle_words=1)
    pairs = []
    for n in range(600):
        size = 1500 if n % 20 == 0 else 50
        words = [f"{n}w{k}" for k in range(size)]
        pairs += [" ".join(words[: size * 9 // 10]), " ".join(words[size // 10 :])]
    signatures = np.array(sign(pa.array(pairs), config).field("signature").to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.6)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.25)
    assert collisions.min() > config.required_collisions


def test_drop_near_duplicates_keeps_one_full_row_per_group(documents):
    text_a = make_prose(1, 100)
    text_b = make_prose(2, 100)
    expected = [
        (1, text_a),
        (3, text_b),
        (4, None),
        (5, None),
        (6, " "),
        (None, text_a),
        (None, text_a),
    ]
    rows = [
        *expected,
        (1, text_a),
        (2, mutate_text(text_a, 0, 1)),
        (7, text_b.replace(" ", "\t")),
    ]
    docs = documents(rows, "node", "root", "row", "nth", "a.b")
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result, [(*row, *5 * ["mine"]) for row in expected])


def test_empty_input_has_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).isEmpty()
