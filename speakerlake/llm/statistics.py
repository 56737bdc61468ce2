"""Language-independent text quality statistics for documents or individual lines."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speakerlake.llm import spans

# Characters classified as symbols, and the word n-gram length used to detect repetition.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "other_share",
    "distinct_share",
    "stutter_share",
    "repeat_share",
)

_CHAR_CLASSES = (
    "uncounted",
    "letter",
    "upper",
    "digit",
    "symbol",
    "punctuation",
    "other",
)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        char_class = "uncounted"
    elif character in SYMBOLS:
        char_class = "symbol"
    elif category == "Lu":
        char_class = "upper"
    else:
        class_by_category = {
            "L": "letter",
            "M": "letter",
            "N": "digit",
            "P": "punctuation",
        }
        char_class = class_by_category.get(category[0], "other")
    return _CHAR_CLASSES.index(char_class)


# Non-ASCII bytes map to "uncounted" here; each character's leading byte is classified later.
_CHAR_CLASS_BY_BYTE = np.array(
    [_classify_char(chr(byte)) for byte in range(128)] + [0] * 128, np.uint8
)


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text counts for each character class, plus the following.

    words           total words
    word_chars      code points in all words
    distinct_words  distinct words
    stutter_words   words equal to the preceding word
    repeat_words    words covered by a `REPEAT_WINDOW`-word n-gram that repeats within the text
    """
    words = spans.words(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    equals_previous = np.zeros(len(hashes) + 1, bool)
    equals_previous[1:-1] = hashes[1:] == hashes[:-1]
    equals_previous[words.bounds] = False
    char_counts = _count_characters(texts)
    return {
        **char_counts,
        "words": n_words,
        "word_chars": sum(char_counts.values()),
        "distinct_words": _count_distinct(hashes, words.bounds),
        "stutter_words": spans.segment_sums(equals_previous[:-1], words.bounds),
        "repeat_words": _count_repeat_words(hashes, words.bounds),
    }


def compute_statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of `STATISTICS` per text. All values are 0 for a text without words."""
    n_words = np.maximum(counts["words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack(
        [
            np.log1p(counts["words"]),
            counts["word_chars"] / n_words,
            *(counts[char_class] / n_chars for char_class in _CHAR_CLASSES[2:]),
            *(
                counts[f"{kind}_words"] / n_words
                for kind in ("distinct", "stutter", "repeat")
            ),
        ]
    )


class Lines(NamedTuple):
    """The non-blank lines of a batch. Text i contains lines `bounds[i]:bounds[i + 1]`."""

    texts: pa.Array
    numbers: np.ndarray
    hashes: np.ndarray
    is_duplicate: np.ndarray
    bounds: np.ndarray


def split_lines(texts: pa.Array) -> Lines:
    """Split texts on line feeds and drop blank lines.

    `numbers` holds zero-based line numbers that count blank lines too. `is_duplicate` marks lines
    equal to an earlier line of the same text.
    """
    line_lists = pc.split_pattern(texts, "\n")
    all_offsets = spans.sizes_to_offsets(line_lists.value_lengths().to_numpy())
    lines = line_lists.flatten()
    nonblank_indices = np.flatnonzero(
        pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy()
    )
    lines = lines.take(nonblank_indices)
    offsets = np.searchsorted(nonblank_indices, all_offsets)
    data, byte_offsets = spans.utf8_buffers(lines)
    hashes = spans.Spans(data, byte_offsets[:-1], byte_offsets[1:], offsets).hashes()
    line_numbers = nonblank_indices - all_offsets[spans.segment_ids(offsets)]
    return Lines(
        lines, line_numbers, hashes, spans.duplicate_masks(hashes, offsets)[1], offsets
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = spans.utf8_buffers(texts)
    classes = _CHAR_CLASS_BY_BYTE[data]
    non_ascii = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_points, inverse = np.unique(non_ascii, return_inverse=True)
    classes[data >= 0xC0] = np.array(
        [_classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )[inverse]
    # Plain letters make up most of a text, so derive their count by subtracting the other classes.
    indices = np.flatnonzero(classes != _CHAR_CLASSES.index("letter"))
    bins = (
        spans.segment_ids(np.searchsorted(indices, offsets)) * len(_CHAR_CLASSES)
        + classes[indices]
    )
    counts = np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )
    counts[:, _CHAR_CLASSES.index("letter")] = np.diff(offsets) - counts.sum(axis=1)
    return dict(zip(_CHAR_CLASSES[1:], counts.T[1:].copy()))


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct hashes in each text.

    The text index is packed into the high bits of each key, so one sort covers the whole batch.
    """
    n_bits = len(offsets).bit_length()
    keys = np.sort(
        spans.segment_ids(offsets).astype(np.uint64) << 64 - n_bits | hashes >> n_bits
    )
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return spans.segment_sums(is_first, offsets)


def _count_repeat_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_hashes, window_offsets = spans.hash_shingles(hashes, offsets, REPEAT_WINDOW)
    repeat_indices = np.flatnonzero(
        spans.duplicate_masks(window_hashes, window_offsets)[0]
    )
    repeat_offsets = np.searchsorted(repeat_indices, window_offsets)
    # Count only the words not already covered by the previous repeated window in the same text.
    newly_covered = np.full(len(repeat_indices) + 1, REPEAT_WINDOW)
    newly_covered[1:-1] = np.minimum(np.diff(repeat_indices), REPEAT_WINDOW)
    newly_covered[repeat_offsets] = REPEAT_WINDOW
    return spans.segment_sums(newly_covered[:-1], repeat_offsets)
