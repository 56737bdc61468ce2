"""Synthetic texts and tables for the tests, including edge cases and deliberately malformed data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "two words",
    "  leading and trailing  ",
    "It's 12.5%, isn't it? We'll see: 'tis so...\r\n\r\nYes!",
    "É é İ ΟΔΟΣ. Σ é J̌ ́x",
    "a b   c  d　\n e\u0085 f\x1c g\x00h   i",
    "日本語のテキスト。絵文字 😀👍🏽 и кириллица",
    "before <|endoftext|> after<|startoftext|>.<|ENDOFTEXT|>",
    "#*$%&|<> " * 30,
    "x" * 3000,
    "-" * 500 + "\n" + " " * 500 + "=" * 301,
    "la " * 40,
    "same line\n\nsame line\n \nsame line\r\nother",
    "1 2 3 4 5 6 7 8 then 1 2 3 4 5 6 7 8 9 and 2 3 4 5 6 7 8 9 but not 1 2 3 4 5 6 7",
]


def make_prose(seed: int, n_words: int, words_per_line: int = 40) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (words[i : i + words_per_line] for i in range(0, n_words, words_per_line))
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_templated_pages(n_pages: int) -> list[str]:
    """Generate pages sharing about 70% of their shingles. Every 50th is a near-duplicate of the previous page."""
    template = make_prose(0, 200, 200)
    bodies = [
        make_prose(n - (n % 50 == 0), 38 + n % 2, 50) for n in range(1, n_pages + 1)
    ]
    return [f"{template} {body}" for body in bodies]


def make_junk_text(seed: int) -> str:
    words = make_prose(seed, 60 + seed % 90).split(" ")
    corrupted_variants = [
        [word + "$$$" for word in words],
        [word.upper() + "!!" for word in words],
        [word for word in words[:8] for _ in range(20)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def write_corpus(folder: Path) -> None:
    """Write synthetic `documents`, `labels` and `pages` tables as Parquet.

    Documents have non-contiguous IDs and mix clean text, low-quality text, near-duplicates and
    edge cases. Pages include duplicate payloads.
    """
    footer = "\nAll rights reserved."
    clean_texts = [
        make_prose(n, 30 + 7 * n % 300) + footer * (n % 3 == 0) for n in range(150)
    ]
    labeled = [(text, 1) for text in clean_texts] + [
        (make_junk_text(n), 0) for n in range(200, 260)
    ]
    near_duplicates = [
        mutate_text(clean_texts[n % 10 + 30], n, n % 12) for n in range(40)
    ]
    texts = (
        [text for text, _ in labeled]
        + near_duplicates
        + 2 * EDGE_CASE_TEXTS
        + [make_prose(999, 30_000)]
    )
    ids = random.Random(0).sample(range(-500, 5000), len(texts) - 1) + [2**62 + 1]
    sources = ["hot", "a", "hot", "B", None, "hot", "é"]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": {3: "Tiny"}.get(n, "void" if text == "" else sources[n % 7]),
            "n_chars": text and len(text) or None,
        }
        for n, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    labels = [
        {"doc_id": doc_id, "quality": quality}
        for doc_id, (_, quality) in zip(ids, labeled)
    ]
    labels += [{"doc_id": ids[-2], "quality": None}, {"doc_id": 77_777, "quality": 0}]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: x",
        "https://example.org/é?q=1",
    ]
    payloads = (
        2 * [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", "PK\x05\x06"]
        + clean_texts[:20]
    )
    pages = [
        {"page_id": page_id, "url": urls[page_id % 4], "html": html}
        for page_id, html in zip(ids, payloads)
    ]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "pages": pages,
    }.items():
        pq.write_table(
            pa.Table.from_pylist(rows), folder / f"{name}.parquet", row_group_size=64
        )
