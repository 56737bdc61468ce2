"""A small synthetic archive of mostly edge-case rows, including deliberately corrupt data."""

import hashlib
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.made_up import (
    annotation,
    block,
    format_block,
    model,
    network,
    packed,
    make_recording,
    make_riff,
    transcript,
)

EARLY = datetime(2021, 3, 1, tzinfo=UTC)
NEW_YEAR = datetime(2022, 1, 1, tzinfo=UTC)
LATE = datetime(2022, 11, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)

COUNCIL_MEMBERS = ["ada", "bo b", "çel'o"]
DEBATE_TURNS = [("ada", 4000), ("bo b", 4000), ("çel'o", 4000), ("guest", 4000)]
DEBATE_WAV = make_recording(DEBATE_TURNS)
DEBATE_TRANSCRIPT = transcript(
    (0, 3.9),
    (3.5, 7.9, "ADA"),
    (7.9, 8.2),
    (None, 9),
    (8.0004, 11.9996),
    (11, 11.4, "ada"),
    (12, 14.5, "Speaker 3"),
    (12.5, 15.5),
    (-1, 2),
    (9, 8, "bo b"),
    (14, 19),
    (30, 33),
    None,
    {"text": ""},
)

_COLUMN_TYPES = {
    "sentence_index": pa.int32(),
    "chunk_index": pa.int32(),
    "score": pa.float64(),
}


def version(name: str) -> str:
    """Return a fake version hash that preserves the sort order of `name`."""
    return name.encode().hex().ljust(64, "0")


def write_edge_case_archive(output_dir: Path) -> None:
    file_columns = "path modified_at content"
    tables = {
        "meeting_sessions": (
            "id event instance session_datetime transcript_path audio_path listed_at",
            _sessions(),
        ),
        "transcript_files": (file_columns, _transcripts()),
        "audio_files": (file_columns, _recordings()),
        "annotation_files": (file_columns, _annotations()),
        "annotation_archives": (file_columns, _archives()),
        "clip_files": (file_columns, _clips()),
        "prepared_examples": (
            "example_id instance conversation_id label origin split audio",
            _examples(),
        ),
        "chunk_scores": (
            "score_id scorer session_id sentence_index chunk_index label score scored_at",
            _scores(),
        ),
        "package_versions": ("top_hash package created_at message", _pushes()),
        "package_files": ("top_hash logical_key size sha256 content", _package_files()),
        "model_pins": (
            "instance top_hash",
            [("city_a", version("a1")), ("city_e", version("a2"))],
        ),
        "speaker_roster": (
            "label instance office gender term_start term_end",
            _roster(),
        ),
        "network_versions": ("top_hash package created_at message", _network_pushes()),
        "network_files": ("top_hash logical_key size sha256 content", _network_files()),
    }
    for name, (columns, rows) in tables.items():
        by_column = zip(columns.split(), zip(*rows))
        arrays = {
            column: pa.array(values, _COLUMN_TYPES.get(column))
            for column, values in by_column
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")


def _sessions() -> list[tuple]:
    def make_session(
        id,
        transcript_path="t/talk.json",
        audio_path="a/debate.wav",
        event="e1",
        city="a",
        started_at=EARLY,
        listed_at=EARLY,
    ):
        event_struct = None if event is False else {"id": event, "body": "Council"}
        return (
            id,
            event_struct,
            f"city_{city}",
            started_at,
            transcript_path,
            audio_path,
            listed_at,
        )

    return [
        make_session("007"),
        make_session("007"),
        make_session("7", "t/a.b.json", "a/stereo", started_at=LATE - SECOND),
        make_session("1e3", "t/.hidden", "a/long.wav", event="e2", started_at=NEW_YEAR),
        make_session("on-end", "t.d/bare", "a/long.wav", event="e3", started_at=LATE),
        make_session(
            "too-early", "t/dot.", "a/silent.wav", event="e3", started_at=EARLY - SECOND
        ),
        make_session(
            "undated", 't/é "q",\n.json', "a/debate.wav", event=False, started_at=None
        ),
        make_session("escapes", "../../up.json", event=None, listed_at=NEW_YEAR),
        make_session("late-text", "t/late.json", "a/stereo", event="a/debate.wav"),
        make_session("late-sound", "t/twin.json", "a/late.wav", event=None),
        make_session("no-text", None, None, event=False),
        make_session("lost-text", ' t/"lost",\r\n\\.json ', "a/lost.wav", event="e4"),
        *(
            make_session(f"bad-{n}", f"t/bad-{n}.json", "a/lost.wav", event=None)
            for n in range(8)
        ),
        make_session("no-sound", audio_path=None),
        *(
            make_session(f"sound-{defect}", audio_path=f"a/{defect}.wav")
            for defect in ("lost", "empty", "cut", "8")
        ),
        make_session("b-first", "t/b.json", event="e5", city="b"),
        make_session("b-undated", "t/none.json", event="e5", city="b", started_at=None),
        make_session(
            "b-before", "t/none.json", event=None, city="b", started_at=EARLY - SECOND
        ),
        *(make_session(f"of-{city}", event="e6", city=city) for city in "cdef"),
        make_session("e-bad-sound", audio_path="a/cut.wav", event="e7", city="e"),
    ]


def _transcripts() -> list[tuple]:
    debate_paths = [
        "t/talk.json",
        "t/a.b.json",
        "t/dot.",
        't/é "q",\n.json',
        "../../up.json",
    ]
    multi_block_transcript = transcript(*((n * 3.1, n * 3.1 + 4.7) for n in range(30)))
    malformed = [
        "",
        DEBATE_TRANSCRIPT[:-20],
        "<html>",
        DEBATE_TRANSCRIPT + "{}",
        f"[{DEBATE_TRANSCRIPT}]",
        "{'sentences': []}",
        "{}",
    ]
    malformed.append(DEBATE_TRANSCRIPT + ',{"end_of_text":true}] junk')
    return [
        *(
            (path, EARLY, DEBATE_TRANSCRIPT)
            for path in [*debate_paths, "t/twin.json", "t/b.json", "t/stray.json"]
        ),
        ("t/.hidden", EARLY, multi_block_transcript),
        ("t.d/bare", EARLY + 1.9 * SECOND, transcript((0.123, 95))),
        ("t/none.json", EARLY, transcript()),
        ("t/late.json", NEW_YEAR, DEBATE_TRANSCRIPT),
        *((f"t/bad-{n}.json", EARLY, text) for n, text in enumerate(malformed)),
    ]


def _recordings() -> list[tuple]:
    metadata_blocks = block(b"LIST", b"data\1") * 70
    return [
        ("a/debate.wav", EARLY, DEBATE_WAV),
        (
            "a/stereo",
            EARLY - SECOND,
            make_recording(DEBATE_TURNS, 1010, 2, seed=1, notes=metadata_blocks),
        ),
        ("a/long.wav", EARLY + 1.9 * SECOND, make_recording(DEBATE_TURNS * 5, seed=2)),
        ("a/late.wav", LATE, DEBATE_WAV + b"trailing"),
        ("a/silent.wav", EARLY, make_riff(format_block(), block(b"data", b""))),
        ("a/empty.wav", EARLY, b""),
        ("a/cut.wav", EARLY, DEBATE_WAV[:-1]),
        (
            "a/8.wav",
            EARLY,
            make_riff(format_block(bits=8), block(b"data", bytes(9000))),
        ),
        ("a/stray.wav", EARLY, b"ID3 no wave"),
    ]


def _annotations() -> list[tuple]:
    turns = [
        ("ada", 0, 4),
        ("ada", 0, 4),
        ("bo b", 4, 8),
        ("çel'o", 8, 12),
        ("Ada", 12, 20),
    ]
    invalid_turns = [
        (None, 0, 3),
        ("", 0, 3),
        ("ada", 3, 1),
        ("ada", 1, None),
        ("ada", -1, 1),
        None,
    ]
    boundary_turns = [
        ("bo b", 4.001, 4.001 + ms / 1000) for ms in (499, 500, 2000, 2499, 2500)
    ]
    return [
        ("annotations/one/007.json", EARLY, annotation(*turns, *invalid_turns)),
        (
            "annotations/two/007.json",
            LATE,
            annotation(("bo b", 8, 12), ("guest", 7.9, 8.05)),
        ),
        ("annotations/one/7.json", EARLY, annotation(*boundary_turns)),
        (
            "annotations/one/1e3.json",
            EARLY,
            annotation(("ada", 1.001, 90), ("bo b", 9.9, 20)),
        ),
        *(
            (f"annotations/one/{name}.json", EARLY, annotation(("ada", 0, 1)))
            for name in (
                "1000",
                "no-text",
                "bad-1",
                "sound-cut",
                "lost-text",
                "too-early",
            )
        ),
        ("annotations/one/b-first.json", EARLY, annotation()),
        ("annotations/one/007.json.bak", EARLY, annotation(*turns)),
        ("annotations/cut/007.json", EARLY, annotation(*turns)[:-3]),
        ("annotations/null/007.json", EARLY, '{"monologues": null}'),
    ]


def _archives() -> list[tuple]:
    member = ("annotations/007.json", annotation(("çel'o", 8, 11)))
    extra_members = [
        ("annotations/", ""),
        ("é notes", ""),
        ("annotations/7.json", b"\xff{"),
    ]
    uncompressed_zip = packed(member, method=0)
    return [
        (
            "packed/deflated.zip",
            EARLY,
            packed((member[0], "replaced"), member, *extra_members),
        ),
        ("packed/stored.zip", EARLY, uncompressed_zip),
        (
            "packed/checksum.zip",
            EARLY,
            uncompressed_zip.replace(b"monologues", b"monoLOGUES"),
        ),
        ("packed/cut.zip", EARLY, uncompressed_zip[:-9]),
        ("packed/nothing.zip", EARLY, packed()),
        ("packed/empty.zip", EARLY, b""),
    ]


def _clips() -> list[tuple]:
    clip = make_recording([("ada", 2500)])
    edge_cases = {
        "diarized/007/ada/same.wav": clip,
        "diarized/007/ada/_again.wav": clip,
        "diarized/007/ada/short.wav": make_recording([("ada", 498)]),
        "diarized/007/ada/cut.wav": clip[:-2],
        "diarized/007/ada/empty.wav": b"",
        "diarized/007/ada/.peaks": b"",
        "diarized/007/ada/.wav": clip,
        "diarized/007/ada/loud.WAV": clip,
        "diarized/007/ada/line.wav\n": clip,
        "diarized/007/ada/deep/x.wav": clip,
        "diarized/007/x.wav": clip,
        "diarized/07/ada/x.wav": clip,
        "diarized/7/bo b/x.wav": make_recording(
            [("bo b", 4499)], 1010, 2, notes=block(b"LIST", b"odd")
        ),
        "diarized-old/007/ada/x.wav": clip,
    }
    session_ids = [
        "007",
        "7",
        "1e3",
        "on-end",
        "undated",
        "escapes",
        "b-first",
        "of-c",
        "of-d",
        "of-e",
    ]
    valid_rows = [
        (
            f"training-data/diarized/{id}/{speaker}/{n}.wav",
            LATE if n % 3 else EARLY,
            audio,
        )
        for n, (id, speaker) in enumerate(
            (id, speaker) for speaker in COUNCIL_MEMBERS for id in session_ids
        )
        for audio in [make_recording([(speaker, 2000 + 170 * n)], seed=n)]
    ]
    return [
        *valid_rows,
        *((f"training-data/{path}", EARLY, data) for path, data in edge_cases.items()),
    ]


def _examples() -> list[tuple]:
    splits = ["train", "train", "train", "test", "valid"]
    rows = [
        (n, "city_a", f"{n % 10:03}", speaker, "clip", splits[n % 5], audio)
        for n, speaker in enumerate((COUNCIL_MEMBERS + ["ada"]) * 20)
        for audio in [
            make_recording(
                [(speaker, 500 + 18 * n)], 500 + n % 2 * 510, 1 + n % 3 // 2, n
            )
        ]
    ]
    clip = make_recording([("ada", 1000)])
    silence = make_riff(format_block(), block(b"data", bytes(400)))
    edge_cases = [
        ("city_a", "000", "ada", "valid", None),
        ("city_a", "000", "ada", "train", clip[:-1]),
        ("city_a", "001", "rare", "train", make_recording([("ada", 98)])),
        ("city_a", "001", "ada", "test", make_recording([("ada", 100)])),
        ("city_a", "004", "bo b", "valid", silence),
        ("city_a", "004", "Ada", "valid", clip),
        ("city_a", "003", "Ada", "test", clip),
        *[
            ("city_b", "1", "ada", split, clip)
            for split in ("train", "train", "test", "valid")
        ],
        ("city_b", "1", "bo b", "valid", make_recording([("bo b", 700)])),
        *[("city_c", "2", "ada", split, clip) for split in ("test", "valid")],
    ]
    return rows + [
        (-1 - n, *row[:3], "annotation", *row[3:]) for n, row in enumerate(edge_cases)
    ]


def _scores() -> list[tuple]:
    records = [
        ("main-v2", "007", 0, 0, "ada", 1.0, EARLY),
        ("main-v2", "007", 0, 1, "ada", 0.5, EARLY),
        ("main-v2", "007", 0, 1, "bo b", 0.5, EARLY),
        ("main-v2", "007", 1, 0, "bo b", 0.9, LATE),
        ("main-v2", "007", 1, 0, "bo b", 0.1, EARLY),
        ("main-v2", "007", 1, 0, "bo b", float("nan"), LATE + SECOND),
        ("main-v2", "007", 1, 1, None, 0.9, NEW_YEAR - SECOND),
        ("main-v2", "007", 4, 0, "çel'o", 0.2, NEW_YEAR),
        ("main-v2", "007", 4, 0, "çel'o", 0.8, NEW_YEAR),
        ("main-v2", "007", 6, 0, "ada", 0.95, EARLY),
        ("main-v2", "007", 6, 1, "bo b", 0.0, LATE),
        ("main-v2", "007", 7, 0, "ada", None, EARLY),
        ("main-v2", "007", 7, 1, "ada", -1.0, EARLY),
        ("main-v2", "007", 10, 0, "ada", 1.5, EARLY),
        ("main-v2", "007", 12, 0, "ada", 0.8, EARLY),
        ("main-v2", "007", 99, 0, "ada", 0.8, EARLY),
        ("main-v2", "007", -1, 0, "ada", 0.8, EARLY),
        ("main-v2", "7", 0, 0, "bo b", 0.5, EARLY),
        ("main-v2", "7", 0, 0, "ada", 0.5, EARLY),
        ("main-v2", "7", 1, 0, "bo b", 0.7499999, EARLY),
        ("main-v2", "unknown", 0, 0, "ada", 0.8, EARLY),
        ("main-v2", "undated", 0, 0, "bo b", 0.8, EARLY),
        *(
            ("main-v2", "1e3", n, 0, COUNCIL_MEMBERS[n * n % 7 % 3], 0.85, NEW_YEAR)
            for n in range(25)
        ),
        *(("main-v1", "007", n, 0, "ada", 0.8, EARLY) for n in (0, 1, 6)),
        ("trial-1", "007", 0, 0, "Ada", 0.55, LATE),
    ]
    rows = [(n, *record) for n, record in enumerate(records)]
    return rows + rows[:7]


def _pushes() -> list[tuple]:
    def make_initial_message(day: int) -> str:
        return f"2021-02-{day:02}T02:30:00 -- initial storage before eval"

    def make_eval_message(day: int, accuracy: str) -> str:
        metrics = f"acc: {accuracy}, pre: 0.50000, rec: nan, loss: nan"
        return f"2021-02-{day:02}T02:30:00 -- eval {metrics}"

    pushes = [
        ("a0", "city_a/model", 0, make_initial_message(1)),
        ("a1", "city_a/model", 1, make_eval_message(1, "0.80000")),
        ("a0", "city_a/model", 2, make_eval_message(1, "0.99000")),
        ("a3", "city_a/model", 3, make_eval_message(2, "0.90000")),
        ("a2", "city_a/model", 3, make_eval_message(3, "0.90000")),
        ("a1", "city_a/model", 4, make_initial_message(4)),
        ("a3", "city_a/model", 5, make_eval_message(5, "nan")),
        ("a3", "city_a/model", 6, make_eval_message(30, "1.00000")),
        ("a3", "city_a/model", 7, make_eval_message(6, "1.0")),
        ("a3", "city_a/model", 8, make_initial_message(7) + "\n"),
        ("a3", "city_a/model", 9, None),
        ("a2", "city_a/model", 10, 'it\'s 100%s "free",\ntext'),
        ("b2", "city_b/model", 0, make_initial_message(1)),
        ("b1", "city_b/model", 0, make_eval_message(2, "0.70000")),
        ("c1", "city_c/model", 0, make_initial_message(1)),
        ("d1", "city_d/model", 0, make_eval_message(1, "0.70000")),
        ("a1", "city_e/model", 0, make_eval_message(1, "0.70000")),
        ("t1", "city_a/training-data", 0, "From commit: abc"),
        ("t2", "city_a/training-data", 1, make_eval_message(1, "0.10000")),
        ("t1", "city_a/training-data", 2, None),
        ("hollow", "city_b/training-data", 0, None),
    ]
    return [
        (version(name), package, EARLY + n * SECOND, message)
        for name, package, n, message in pushes
    ]


def _package_files() -> list[tuple]:
    accurate_model = model({speaker: speaker for speaker in reversed(COUNCIL_MEMBERS)})
    mislabeled_model = model({"ada": "bo b", "bo b": "ada", "zed": "guest"}, gain=100)
    auxiliary_files = [
        "runs/0/x",
        "checkpoint-/x",
        "checkpoint-notes",
        "extra/runs/x",
        "Checkpoint-1/x",
    ]
    intact = [
        *(
            (name, "trained-model/model.json", accurate_model)
            for name in ("a0", "a1", "b1", "unlisted")
        ),
        *(
            ("a1", f"trained-model/{path}", b"")
            for path in [*auxiliary_files, "notes.gz"]
        ),
        ("a1", "trained-model-wide/model.json", mislabeled_model),
        ("a2", "trained-model/model.json", mislabeled_model),
        ("b2", "trained-model-wide/model.json", accurate_model),
        (
            "c1",
            "trained-model/model.json",
            b'{"labels": ["ada"], "weights": [[1]], "bias": [0]}',
        ),
        *(
            ("t1", f"diarized/{key}", key.encode())
            for key in ("x", "y", "old name", "_kept")
        ),
        ("t2", "diarized/x", b"y"),
        ("t2", "diarized/y", b"x"),
        ("t2", "diarized/new name", b"old name"),
        ("t2", "diarized/_kept", b"_kept"),
    ]
    corrupt = [
        ("d1", "trained-model/model.json", accurate_model, accurate_model + b" "),
        ("t1", "diarized/altered", b"one", b"two"),
    ]
    return _to_package_file_rows(intact, corrupt)


def _network_pushes() -> list[tuple]:
    pushes = ["n0 city_a 0", "n1 city_a 1", "n2 city_b 0", "n3 city_b 0", "n4 city_c 0"]
    pushes += ["n1 city_d 0", "n3 city_d 1", "n0 pretrained 0"]
    return [
        (version(name), f"{owner}/network", EARLY + int(n) * SECOND, "pushed")
        for name, owner, n in map(str.split, pushes)
    ]


def _network_files() -> list[tuple]:
    networks = {
        "n0": network(["guest", *COUNCIL_MEMBERS]),
        "n1": network(COUNCIL_MEMBERS[::-1]),
        "n2": network(COUNCIL_MEMBERS, width=30),
        "n3": network(COUNCIL_MEMBERS),
        "n4": b'{"labels": ["ada"]}',
    }
    intact = [
        (name, "trained-model/network.json", content)
        for name, content in networks.items()
    ]
    return _to_package_file_rows(intact, [("n3", "note.txt", b"whole", b"cut")])


def _to_package_file_rows(intact: list[tuple], corrupt: list[tuple]) -> list[tuple]:
    return [
        (
            version(name),
            key,
            len(original),
            hashlib.sha256(original).hexdigest(),
            stored,
        )
        for name, key, original, stored in [(*row, row[-1]) for row in intact] + corrupt
    ]


def _roster() -> list[tuple]:
    return [
        ("ada", "city_a", "chair", "woman", date(2021, 3, 1), None),
        ("bo b", "city_a", "member", None, date(2010, 1, 1), date(2022, 1, 1)),
        ("silent", "city_a", "member", None, date(2010, 1, 1), None),
        ("çel'o", "city_b", None, "man", date(2010, 1, 1), None),
    ]
