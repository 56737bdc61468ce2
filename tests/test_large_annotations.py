"""Tests for annotations too large to store inline, using synthetic and often malformed JSON."""

import io
import json
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from speakerlake.functions.json_stream import split_document
from speakerlake.operators.annotations import validate_annotations
from speakerlake.operators.archives import expand_archives, members_as_annotations
from speakerlake.plans.prepare import EXAMPLE_KEY, prepare_dataset
from speakerlake.queries import preparation
from speakerlake.sources.datasets import read_dataset
from speakerlake.sources.files import read_folder, write_files
from tests import by_hand
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import annotation, packed

PROJECTION = {"speaker": {"id": {}}, "start": {}}
FIELD_NAMES = st.sampled_from(["speaker", "id", "start", "items", 'é"\\'])
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-99, 99)
    | st.floats(-9, 9)
    | st.text(max_size=60),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(FIELD_NAMES, children),
)


def split_content(content: bytes, buffer_size: int = 32) -> list[tuple[int, str]]:
    return list(
        split_document(lambda: io.BytesIO(content), "items", PROJECTION, buffer_size)
    )


def project_fields(value, projection: dict):
    if isinstance(value, dict):
        return {
            name: project_fields(value[name], projection[name])
            for name in projection.keys() & value
        }
    return [] if isinstance(value, list) else value


@settings(max_examples=300, deadline=None)
@given(
    st.lists(VALUES), VALUES, st.sampled_from([None, 0, 40]), st.booleans(), st.data()
)
def test_split_preserves_items_and_rejects_invalid_documents(
    items, other, indent, ensure_ascii, data
):
    document = {"before": other, "items": items, "after": other}
    content = bytearray(
        json.dumps(document, indent=indent, ensure_ascii=ensure_ascii).encode()
    )
    if data.draw(st.booleans()):
        offset = data.draw(st.integers(0, len(content)))
        content[offset : offset + 1] = data.draw(
            st.sampled_from([b"", b",", b'"', b"]", b"\n", b"\xff"])
        )
    try:
        expected_items = json.loads(content.decode()).get("items")
    except ValueError:
        assert split_content(content) == [(0, "{")]
        return
    if not isinstance(expected_items, list):
        assert split_content(content) == [(0, "{}")]
        return
    actual_items = []
    for start_index, text in split_content(content):
        assert start_index == len(actual_items)
        actual_items += json.loads(text)["items"]
    assert [project_fields(v, PROJECTION) for v in actual_items] == [
        project_fields(v, PROJECTION) for v in expected_items
    ]


def test_peak_memory_depends_on_buffer_size_not_document_size():
    large_item = {
        "start": 1,
        "note": "x" * 3_000_000,
        "terms": [{"text": "y" * 90}] * 20_000,
    }
    content = json.dumps(
        {"other": large_item, "items": [large_item, *[{"start": 2}] * 20_000]}
    ).encode()
    tracemalloc.start()
    chunks = split_document(lambda: io.BytesIO(content), "items", PROJECTION, 1 << 15)
    n_items = sum(text.count("start") for _, text in chunks)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_items == 20_001 and peak_bytes < len(content) / 10


def test_streamed_and_inline_members_yield_same_monologues_and_errors(spark, tmp_path):
    large_doc = annotation(
        *((f"çel'o {n}", n, n + 0.0005 * n) for n in range(1500)), None
    )
    large_item = {
        "terms": ["x" * 300] * 9,
        "speaker": {"id": "a" * 300, "photo": "b" * 900},
        "end": 3,
    }
    texts = [
        *(
            large_doc,
            large_doc[:-1],
            large_doc + "{}",
            f"[{large_doc}]",
            " " * 999 + large_doc,
            "\ufeff" + large_doc,
        ),
        *(
            "",
            " ",
            "{}",
            "null",
            '{"monologues": {}}',
            '{"monologues": [NaN]}',
            annotation(),
        ),
        json.dumps(
            {
                "monologues": [
                    large_item | {"start": 1},
                    7,
                    "text",
                    [],
                    {"speaker": "x" * 500},
                ]
            }
        ),
        '{"monologues": [{"start": 1}], "\\u006donologues": [{"start": 2}]}',
        b'{"monologues": [], "note": "\xff"}',
    ]
    members = [
        *((f"{n}.json", text) for n, text in enumerate(texts)),
        ("notes.txt", large_doc),
    ]
    archives_df = spark.createDataFrame(
        [("a.zip", packed(*members))], "path string, content binary"
    )

    def collect_validated_rows(max_inline_bytes: int) -> list[tuple]:
        members_df = expand_archives(archives_df, str(tmp_path), max_inline_bytes)
        return collect_sorted_rows(
            validate_annotations(members_as_annotations(members_df, 200), 500)
        )

    assert_rows_equal(collect_validated_rows(0), collect_validated_rows(1 << 20))
    assert len(list(tmp_path.iterdir())) == len(texts) - 1


def test_dataset_is_independent_of_inline_size_limit(odd, odd_by_hand, tmp_path):
    write_files(odd.packed_annotations, {"path": f"{tmp_path}/packed"})
    archive = odd.with_tables(
        annotation_archives=read_folder(odd.spark, f"{tmp_path}/packed")
    )
    dataset_df = read_dataset(
        odd.spark, prepare_dataset(archive, str(tmp_path), largest_cell=0).folder
    )
    columns = [
        "conversation_id",
        "label",
        "start_ms",
        "end_ms",
        preparation.pcm_digest(),
    ]
    assert_rows_equal(dataset_df.select(*EXAMPLE_KEY, *columns), odd_by_hand.dataset)
    assert odd.spark.read.parquet(f"{tmp_path}/quarantine/archives").count() == 3


def test_reads_all_monologues_from_archives(spark, data_dir, expected):
    expected_rows = [
        ("/".join(key), i, (item.get("speaker") or {}).get("id"))
        + tuple(by_hand.to_milliseconds(item, "start", "end"))
        for key, content in expected.members.items()
        if key[1].endswith(".json")
        for i, item in enumerate(by_hand.parse_json_array(content, "monologues") or ())
    ]
    actual_df = preparation.read_packed_annotations(spark, data_dir)
    assert_rows_equal(actual_df.drop("conversation_id", "usable"), expected_rows)
