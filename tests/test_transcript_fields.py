"""Test parsing transcripts with a user-supplied schema, using synthetic nonconforming documents."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from speakerlake.operators.transcripts import find_invalid_transcripts
from speakerlake.plans.transcript_fields import (
    explode_transcript_sentences,
    store_transcript_fields,
)
from speakerlake.queries import media, load_specification
from speakerlake.sources.files import read_folder
from speakerlake.sources.reports import quarantine_table
from tests import by_hand
from tests.compare import assert_rows_equal, explain_plan, collect_sorted_rows

SCHEMA_FIELDS = {"text", "confidence", "words"}


def get_extra_fields(sentence) -> dict:
    fields = sentence if isinstance(sentence, dict) else {}
    return {name: value for name, value in fields.items() if name not in SCHEMA_FIELDS}


def test_declared_and_extra_fields_match_source_files(spark, data_dir, expected, duck):
    result_df = media.read_transcript_fields(spark, data_dir)
    assert_rows_equal(
        result_df.drop("other_fields"),
        duck.sql(load_specification("declared_fields")).fetchall(),
    )
    for path, index, extra_json in collect_sorted_rows(
        result_df.select("path", "sentence_index", "other_fields")
    ):
        sentences = by_hand.parse_json_array(
            expected.files("transcript_files")[path], "sentences"
        )
        assert json.loads(extra_json) == get_extra_fields(sentences[index])
    assert "Python" not in explain_plan(result_df) and "Exchange" not in explain_plan(
        result_df
    )


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    words = [{"text": ""}, {"text": 1}, None, "loose", {"Text": "x"}, {"text": "é\n"}]
    cases = [
        ({"text": 7, "confidence": "0.5", "words": {}, "index": "3"}, (None,) * 5),
        (
            {"text": "", "confidence": 1, "words": [], "index": -(2**63)},
            ("", 1, 0, "", -(2**63)),
        ),
        (
            {"Text": "a", "words": words, "index": 2**63, "a.b": None},
            (None, None, 6, " é\n", None),
        ),
        (
            {"confidence": 1e-7, "index": 1.5, "": {"deep": [1, None]}},
            (None, 1e-7, *[None] * 3),
        ),
        ({"confidence": True, "index": 4, "words": "[]"}, (None, None, None, None, 4)),
        ('{"text": "no object"}', (None,) * 5),
        (None, (None,) * 5),
    ]
    text = json.dumps(
        {"source": ["no text"], "sentences": [sentence for sentence, _ in cases]}
    )
    # A duplicate JSON key forces the whole file onto the slower parsing path.
    files = {
        "path": ["plain", "twice"],
        "content": [text, '{"source": "first", ' + text[1:]],
    }
    pq.write_table(pa.table(files), tmp_path / "transcript_files.parquet")
    rows = media.read_transcript_fields(spark, str(tmp_path)).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        sentence, expected_values = cases[row.sentence_index]
        assert (
            row.text,
            row.confidence,
            row.n_words,
            row.words,
            row.stated_index,
        ) == expected_values
        assert row.source is None and json.loads(row.other_fields) == get_extra_fields(
            sentence
        )
        assert row.other_names == ",".join(sorted(get_extra_fields(sentence)))


def test_custom_schema_keeps_extra_fields_queryable(spark, tmp_path):
    sentence = {
        "words": [{"at": [1, 2.5, 300], "pos": "noun"}],
        "tags": {"x": True, "y": 0},
    }
    document = {
        "made": {"on": "2022-01-31", "by": "hand"},
        "take": 2,
        "sentences": [sentence],
    }
    texts = {
        "good": json.dumps(document),
        "none": '{"sentences": []}',
        "cut": '{"sentences": [',
    }
    (tmp_path / "files").mkdir()
    for name, text in texts.items():
        (tmp_path / "files" / name).write_text(text)
    files_df = read_folder(spark, f"{tmp_path}/files", as_text=True)
    schema = """made struct<`on` date>, sentences array<struct<
        words array<struct<at array<tinyint>>>, tags map<string, boolean>>>"""
    stored_df = store_transcript_fields(files_df, schema, str(tmp_path))
    assert_rows_equal(stored_df.select("path"), [("good",), ("none",)])
    result_df = explode_transcript_sentences(stored_df).selectExpr(
        *("string(document.made.on)", "document.made.other_fields:by::string"),
        *(
            "document.other_fields:take::int",
            "sentence.words[0].other_fields:pos::string",
        ),
        *("sentence.words[0].at", "sentence.tags"),
    )
    expected_row = (
        "2022-01-31",
        "hand",
        2,
        "noun",
        [1, None, None],
        {"x": True, "y": None},
    )
    assert result_df.collect() == [expected_row]
    quarantined_df = quarantine_table(spark, str(tmp_path), "transcripts").read()
    assert_rows_equal(
        quarantined_df.select("path", "reason"), find_invalid_transcripts(files_df)
    )


@pytest.mark.parametrize(
    "schema", ["sentences string", "other_fields int", "audio binary"]
)
def test_rejects_unsupported_schema(odd, tmp_path, schema):
    with pytest.raises(ValueError):
        store_transcript_fields(odd.transcripts, schema, str(tmp_path))
