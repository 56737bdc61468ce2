"""Quality filter for documents that pass two base rules and consist mostly of content lines."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.llm import spans, statistics
from speakerlake.llm.labels import sample_labeled_documents
from speakerlake.llm.line_crf import MIN_LINE_OCCURRENCES, LineCrf, fit_line_crf
from speakerlake.llm.tasks import convert, chunk_slices, sanitize_text

# Base rule thresholds, and the minimum fraction of a document's characters in content lines.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

# Size limits for the labeled sample used to train the line model.
MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 60_000

_MAX_BOILERPLATE_LINE_WORDS = 30
_N_FEATURES = len(statistics.STATISTICS) + 3
_EXAMPLE_SCHEMA = (
    "doc_id bigint, quality int, number bigint, hash bigint, is_duplicate boolean, "
    "n_words bigint, features array<double>"
)
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, "
    "boilerplate_lines array<int>"
)


def quality_verdict(
    text: Column | str, model: LineCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> Column:
    """Return a struct column of quality metrics, computed per text without a shuffle.

    n_words, word_chars  number of words, and number of code points in them
    n_symbols            number of characters that are in `statistics.SYMBOLS`
    n_dup_lines          number of non-blank lines that duplicate an earlier line
    n_repeat_words       number of words covered by 8-grams that occur at least twice
    base_failed          whether the text has too few words or too many repeated words
    boilerplate_lines    zero-based numbers of the lines the model classifies as boilerplate
    content_share        fraction of `word_chars` in the remaining lines
    kept                 whether the text passes the base rules and meets `min_content_share`

    Null or blank texts get all-zero metrics and are not kept. Since this is a column expression,
    it preserves all input rows, including duplicates, and their other columns.
    """
    evaluate = partial(judge_texts, model=model, min_content_share=min_content_share)
    return convert(evaluate, _VERDICT_SCHEMA, sanitize_text(text))


def judge_texts(texts: pa.Array, model: LineCrf, min_content_share: float) -> pa.Array:
    counts = statistics.count(texts)
    lines = statistics.split_lines(texts)
    line_counts = statistics.count(lines.texts)
    is_boilerplate = model.decode(
        _build_line_features(lines, line_counts), lines.hashes, lines.bounds
    )
    content_chars = spans.segment_sums(
        line_counts["word_chars"] * ~is_boilerplate, lines.bounds
    )
    content_share = content_chars / np.maximum(counts["word_chars"], 1)
    n_words = counts["words"]
    n_repeat_words = counts["repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    fields = {
        "n_words": n_words,
        "word_chars": counts["word_chars"],
        "n_symbols": counts["symbol"],
        "n_dup_lines": spans.segment_sums(lines.is_duplicate, lines.bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(
            spans.sizes_to_offsets(is_boilerplate)[lines.bounds],
            lines.numbers[is_boilerplate].astype(np.int32),
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LineCrf:
    """Train a line classifier from document-level `labels` `(doc_id, quality)`.

    The training sample has at most `max_lines` lines from at most `max_documents` documents. A line
    is labeled as boilerplate if its document is low quality, if it duplicates an earlier line in
    the document, or if it is short and recurs in many contexts. With no training examples, the
    model classifies every line as content.
    """
    sample = sample_labeled_documents(docs, labels, max_documents).select(
        F.col("doc_id").cast("bigint"),
        F.col("quality").cast("int"),
        sanitize_text("text").alias("text"),
    )
    examples = sample.mapInArrow(_featurize_line_batches, _EXAMPLE_SCHEMA)
    table = (
        examples.orderBy(F.xxhash64("doc_id"), "doc_id", "number")
        .limit(max_lines)
        .toArrow()
    )
    doc_ids = table["doc_id"].to_numpy()
    hashes = table["hash"].to_numpy().astype(np.uint64)
    is_first_line = np.ones(len(table), bool)
    is_first_line[1:] = doc_ids[1:] != doc_ids[:-1]
    is_short = table["n_words"].to_numpy() <= _MAX_BOILERPLATE_LINE_WORDS
    is_boilerplate = (
        (table["quality"].to_numpy() == 0)
        | table["is_duplicate"].to_numpy()
        | (is_short & _is_boilerplate_line(hashes))
    )
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    bounds = np.append(np.flatnonzero(is_first_line), len(table))
    return fit_line_crf(features, hashes, is_boilerplate, bounds)


def _is_boilerplate_line(hashes: np.ndarray) -> np.ndarray:
    """Flag lines with many distinct preceding lines; a line in copied text follows the same one."""
    _, line_ids, n_occurrences = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    contexts = np.unique(line_ids * len(line_ids) + np.roll(line_ids, 1))
    n_contexts = np.bincount(
        contexts // max(1, len(line_ids)), minlength=len(n_occurrences)
    )
    return ((n_contexts >= MIN_LINE_OCCURRENCES) & (2 * n_contexts > n_occurrences))[
        line_ids
    ]


def _build_line_features(
    lines: statistics.Lines, counts: dict[str, np.ndarray]
) -> np.ndarray:
    """Build per-line features: text statistics plus duplicate, first-line and last-line flags."""
    is_doc_boundary = np.zeros(len(lines.hashes) + 1, bool)
    is_doc_boundary[lines.bounds] = True
    stats = statistics.compute_statistics(counts)
    # Log-scale word length so that outliers such as URLs do not dominate the linear model.
    word_length_index = statistics.STATISTICS.index("word_length")
    stats[:, word_length_index] = np.log1p(stats[:, word_length_index])
    return np.column_stack(
        [stats, lines.is_duplicate, is_doc_boundary[:-1], is_doc_boundary[1:]]
    )


def _featurize_line_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        lines = statistics.split_lines(docs["text"])
        counts = statistics.count(lines.texts)
        doc_indices = spans.segment_ids(lines.bounds)
        features = pa.ListArray.from_arrays(
            np.arange(len(doc_indices) + 1) * _N_FEATURES,
            _build_line_features(lines, counts).ravel(),
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "quality": docs["quality"].take(doc_indices),
                "number": lines.numbers,
                "hash": lines.hashes.view(np.int64),
                "is_duplicate": lines.is_duplicate,
                "n_words": counts["words"],
                "features": features,
            }
        )
