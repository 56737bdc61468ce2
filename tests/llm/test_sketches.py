import pyarrow as pa
import pytest

from speakerlake.llm import queries, sketches
from speakerlake.llm.sketches import sketch
from speakerlake.llm.successors import with_next_text
from tests.compare import assert_rows_equal
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_TEXTS, mutate_text, make_prose


def test_sketch_at_scale_one_contains_every_shingle(documents):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(0, 200_000)]
    ]
    sketched = documents(rows, "sketch").withColumn("full", sketch("text", scale=1))
    round_trips = (
        sketches.parse_sketch(sketches.serialize_sketch("full")) == sketched.full
    )
    expected = [(len(by_hand.shingle_set(text, 5)), True) for _, text in rows]
    assert_rows_equal(
        sketched.withColumn("same", round_trips).selectExpr("size(full)", "same"),
        expected,
    )
    assert not documents([]).select(sketch("text")).collect()


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [make_prose(1, 300)] * 2
    batched = sketches.sketch_texts(pa.array(texts), 2, 5).to_pylist()
    assert batched == [
        sketches.sketch_texts(pa.array([t]), 2, 5)[0].as_py() for t in texts
    ]
    assert all(hashes == sorted(set(hashes)) for hashes in batched)


def test_fingerprints_distinguish_short_texts_and_contain_sketch(documents):
    texts = [*EDGE_CASE_TEXTS, *(f"note {n}" for n in range(200)), make_prose(1, 500)]
    columns = sketches.fingerprint("text").alias("own"), sketch("text").alias("plain")
    df = documents(enumerate(texts)).select("text", *columns)
    rows = df.withColumn(
        "rescaled", sketches.downsample_sketch("own", sketches.SCALE)
    ).collect()
    for row in rows:
        assert row.rescaled == row.plain
        assert len(row.own) == max(len(row.plain), bool(by_hand.words(row.text)))
    n_sets = len({frozenset(by_hand.shingle_set(text, 5)) for text in texts})
    assert len({tuple(row.own) for row in rows}) == n_sets
    assert sketches.sketch_texts(pa.array(["", " "]), 8, 5, True).to_pylist() == [
        [],
        [],
    ]


def test_sketches_merge_downsample_and_estimate_containment_in_much_longer_texts(spark):
    book = make_prose(1, 60_000)
    unrelated = make_prose(2, 300)
    excerpt = " ".join(book.split()[5000:5600])
    mixed = f"{excerpt} {unrelated}"
    mutated = mutate_text(book, 0, 2000)
    columns = ["book", "outside", "excerpt", "mixed", "altered", "blank"]
    texts_df = spark.createDataFrame(
        [(book, unrelated, excerpt, mixed, mutated, " ")], columns
    )
    sketched = texts_df.select(
        *(sketch(c).alias(c) for c in columns), sketch("book", 64).alias("coarse")
    )
    row = sketched.select(
        sketches.containment("excerpt", "book"),
        sketches.containment("outside", "book"),
        sketches.containment("blank", "book"),
        sketches.resemblance("blank", "blank"),
        sketches.downsample_sketch("book", 64) == sketched.coarse,
        sketches.containment("mixed", "book"),
        sketches.containment("mixed", sketches.merge("book", "outside")),
        sketches.resemblance("book", "altered"),
    ).first()
    shingles_a = by_hand.shingle_set(book, 5)
    shingles_b = by_hand.shingle_set(mutated, 5)
    assert row[:5] == (1.0, 0.0, None, 1.0, True)
    assert row[5] == pytest.approx(2 / 3, abs=0.12) and row[6] >= 0.96
    assert row[7] == pytest.approx(
        len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.02
    )


def test_next_document_comparison_matches_sampled_shingle_reference(
    spark, corpus, texts
):
    # Hash each shingle as a separate text so the threshold and set operations run in plain Python.
    shingle_sets = [
        {" ".join(words) for words in by_hand.shingle_set(text, 5)}
        for text in texts.values()
    ]
    all_shingles = list(set().union(*shingle_sets))
    hashes = sketches.sketch_texts(pa.array(all_shingles), 1, 5).flatten().to_pylist()
    hash_by_shingle = dict(zip(all_shingles, hashes, strict=True))
    samples = [
        {
            hash_by_shingle[s]
            for s in shingles
            if hash_by_shingle[s] < 2**63 / sketches.SCALE
        }
        for shingles in shingle_sets
    ]
    fingerprints = [
        sample or set(sorted(map(hash_by_shingle.get, shingles))[:1])
        for sample, shingles in zip(samples, shingle_sets)
    ]

    expected = []
    for doc_id, sample, fp, next_fp in zip(
        texts, samples, fingerprints, fingerprints[1:] + fingerprints[:1]
    ):
        jaccard = len(fp & next_fp) / len(fp | next_fp) if fp | next_fp else 1.0
        containment = len(sample & next_fp) / len(sample) if sample else None
        expected.append(
            (doc_id, ",".join(map(str, sorted(next_fp))), jaccard, containment)
        )
    pairs = with_next_text(queries.read_table(spark, corpus, "documents"))
    result = sketches.compare_texts(pairs, "text", "next_text")
    assert_rows_equal(result.select("doc_id", "next_text.*"), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 600])
def test_with_next_text_breaks_id_ties_by_text(documents, n_rows):
    rows = [
        (n % 41 - 20, None if n % 50 == 0 else f"text {n % 7}") for n in range(n_rows)
    ]
    ordered = sorted((doc_id, text or "") for doc_id, text in rows)
    expected = [
        (*row, next_row[1]) for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    docs = documents([*rows, (None, "no id")], "block", "next_text")
    assert_rows_equal(with_next_text(docs), expected)
