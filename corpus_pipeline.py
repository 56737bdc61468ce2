"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the directory containing `documents.parquet` and `labels.parquet`. All stages but the
last preserve the input schema. Stages that run Python reduce the session's Arrow batch size so the
workers fit in memory alongside a JVM heap filled by the joins; `run` restores that setting.

Every stage handles texts of any length without truncation, returns no rows for empty input, and
tolerates extra columns with any name. All but the last pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.llm import mixing
from speakerlake.llm.byte_pairs import BytePairCodec
from speakerlake.llm.line_dedup import remove_repeated_runs, recover_original_texts
from speakerlake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from speakerlake.llm.pretokens import vocabulary_path
from speakerlake.llm.queries import SOURCE_WEIGHTS, read_table, training_labels
from speakerlake.llm.rule_ensemble import fit_rule_ensemble
from speakerlake.llm.tasks import small_batches, use_small_batches
from speakerlake.scratch import scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents rejected by a rule ensemble trained on the labeled documents.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text
    is scored as an empty string, and the 0.5 threshold is inclusive.
    """
    use_small_batches(spark)
    labels = training_labels(read_table(spark, sf_dir, "labels"))
    return fit_rule_ensemble(docs, labels).keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, and drop documents that become blank as a result.

    The first occurrence, by document id and then line position, is kept. Null or blank texts and
    rows with a null id are unchanged. Duplicate rows are all kept and have the same lines removed.
    `n_chars` is recomputed.
    """
    passthrough_struct = F.struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_runs(docs.select("doc_id", "text", passthrough_struct))
    deduped_df = deduped_df.where(
        r"size(removed_lines) = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'"
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles.

    Line deduplication removes the very lines that identify a near-duplicate, so modified documents
    are compared on both their current and original text. Texts with no words and rows with a null
    id are always kept. Among rows with the same id, one with the minimum text is kept.
    """
    use_small_batches(spark)
    originals_df = recover_original_texts(docs, read_table(spark, sf_dir, "documents"))
    return drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80), originals_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to source weights of 5, 2, 1; upsampling duplicates rows.

    A null source is treated as its own source, ordered last. Texts with no words have zero weight
    and are dropped. Duplicate input rows count separately, and sampling is deterministic.
    """
    use_small_batches(spark)
    sizes = mixing.measure_sizes(docs)
    return mixing.plan_mixture(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    ).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as little-endian 32-bit token ids and flag whether it decodes losslessly.

    Returns one row per input row, including duplicates. Null text is treated as an empty string
    and produces no tokens.
    """
    use_small_batches(spark)
    codec = BytePairCodec(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    encoded_df = docs.select(
        "doc_id", "source", "text", codec.round_trip("text").alias("trip")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "length(trip.ids) div 4 AS n_tokens",
        "trip.ids AS token_ids",
        "trip.decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
