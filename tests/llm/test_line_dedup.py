import random
import re

import duckdb
import pytest

from speakerlake.llm import queries
from speakerlake.llm.line_dedup import hash_lines, remove_repeated_runs, winnow
from tests.compare import assert_rows_equal, explain_plan
from tests.llm import by_hand


def test_deduplicate_lines_matches_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.DEDUPLICATE_LINES_SQL).fetchall()
    result = queries.deduplicate_lines(spark, corpus)
    assert_rows_equal(result, expected)
    assert any(n_removed for *_, n_removed in expected)
    assert not re.search("Python|Pandas|Arrow", explain_plan(result))


@pytest.mark.parametrize("min_lines, min_chars", [(1, 99), (3, 12), (5, 10**9)])
def test_winnowing_finds_every_repeated_run(documents, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "bb", "cccc", "d" * 9, "e" * 12, "", " \r"]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randint(1, 25))) for n in range(-5, 55)
    }
    expected = []
    for doc_id, removed in by_hand.removed_lines(texts, min_lines, min_chars).items():
        remaining_lines = [
            line for n, line in enumerate(texts[doc_id].split("\n")) if n not in removed
        ]
        expected.append((doc_id, "\n".join(remaining_lines), removed))
    assert_rows_equal(
        remove_repeated_runs(documents(texts.items()), min_lines, min_chars), expected
    )


def test_winnowing_has_expected_density_and_covers_every_window(documents):
    lines = hash_lines(documents([(1, "\n".join(map(str, range(3000))))]))
    selected_positions = sorted(row.at for row in winnow(lines, 9, 10**9).collect())
    assert len(selected_positions) == pytest.approx(3000 * 2 / (9 + 1), rel=0.1)
    assert max(b - a for a, b in zip(selected_positions, selected_positions[1:])) <= 9


def test_handles_edge_case_rows(documents):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(40_000)))
    input_rows = [
        (1, run),
        (1, run),
        (2, f"x\n{run}"),
        (2, "p\nq\nr\ns"),
        (None, run),
        (3, None),
    ]
    expected = [(1, run), (1, run), (2, "x"), (2, "p\nq\nr\ns"), (None, run), (3, None)]
    input_rows += [(4, ""), (5, long_text), (6, f"new\n{long_text}\nend")]
    expected += [(4, ""), (5, long_text), (6, "new\nend")]
    docs = documents(
        input_rows, "row", "version", "removed", "lines", "parts", "removed_lines"
    )
    result = remove_repeated_runs(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.drop("removed_lines"), [(*row, *5 * ["mine"]) for row in expected]
    )
    assert remove_repeated_runs(documents([])).isEmpty()
