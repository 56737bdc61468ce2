"""Predefined queries over the corpus operators, each a function of `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `pages.parquet`. Vocabularies are
loaded from $TOKENIZER_DIR. Queries that write files use a new directory under
`spark.checkpoint.dir`. The DuckDB SQL next to a query defines its expected result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.llm import mixing, token_files, warc_reader, warc_writer
from speakerlake.llm.byte_pairs import BytePairCodec
from speakerlake.llm.collocations import CollocationConfig, top_collocations
from speakerlake.llm.jaccard_join import jaccard_components
from speakerlake.llm.labels import is_held_out
from speakerlake.llm.line_dedup import remove_repeated_runs
from speakerlake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from speakerlake.llm.pretokens import vocabulary_path
from speakerlake.llm.quality_rules import fit_line_model, quality_verdict
from speakerlake.llm.rule_ensemble import fit_rule_ensemble
from speakerlake.llm.shingle_sets import JaccardThreshold
from speakerlake.llm.tasks import small_batches, sanitize_text
from speakerlake.llm.token_counts import count_tokens
from speakerlake.scratch import new_scratch_path, scratch_table

CONTEXT_TOKENS = 2048
END_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
COLLOCATIONS_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the quality labels for training, excluding the held-out set."""
    return labels.where(~is_held_out()).select("doc_id", "quality")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, then read the records back and return their payload metadata.

    For revisit records, `refers_to` is the id of the page that holds the original payload.
    """
    output_dir = new_scratch_path(spark, "web-archive")
    warc_writer.write_packages(read_table(spark, data_dir, "pages"), output_dir)
    records = warc_reader.read_packages(spark, output_dir).select(
        F.col("headers")[warc_writer.PAGE_ID_HEADER.lower()]
        .cast("bigint")
        .alias("page_id"),
        F.length("payload").cast("bigint").alias("n_bytes"),
        warc_writer.payload_digest("payload").alias("digest"),
        *("record_type", "record_id", "refers_to", "url", "error"),
    )
    resolved = warc_reader.resolve_revisits(
        scratch_table(records), "page_id", "n_bytes", "digest"
    )
    return resolved.selectExpr(
        "page_id",
        "coalesce(n_bytes, original.n_bytes) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
        "error",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% word-bigram Jaccard similarity; mark each group's lowest id kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=2, percent=80)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn(
        "n_bytes", F.octet_length(sanitize_text("text")).cast("bigint")
    )
    return count_tokens(
        docs_with_size, vocabulary_path("word_bpe_49k.json")
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three lines, or of 200 characters, that appeared earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_runs(docs)
    return cleaned.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed_lines"
    )


DEDUPLICATE_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, list(line) OVER three AS texts, list(number) OVER three AS numbers
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, numbers[1] AS first, numbers[n] AS last
    FROM (SELECT *, unnest([1, 2, 3]) AS n FROM ahead)
    WHERE n <= len(texts) AND (n = 3 OR length(array_to_string(texts[1:n], '')) >= 200)
    QUALIFY row_number() OVER (PARTITION BY texts[1:n] ORDER BY doc_id, numbers[1]) > 1
), judged AS (
    SELECT *, EXISTS (
        FROM later_runs r WHERE r.doc_id = lines.doc_id AND number BETWEEN r.first AND r.last
    ) AS removed
    FROM lines
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '')
    END AS text,
    count(*) FILTER (removed) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a rule ensemble trained without the `held_out` labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_rule_ensemble(
        docs, training_labels(read_table(spark, data_dir, "labels"))
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow files of token ids, then read them back and checksum each."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-shards")
    token_files.write_token_files(
        docs, output_dir, vocabulary_path("byte_bpe_50k.json"), END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all documents against the base rules and the minimum content share."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_line_model(docs, training_labels(read_table(spark, data_dir, "labels")))
    evaluated = docs.select("doc_id", quality_verdict("text", model).alias("verdict"))
    return (
        evaluated.select("doc_id", "verdict.*")
        .withColumn("n_boilerplate_lines", F.size("boilerplate_lines").cast("bigint"))
        .drop("boilerplate_lines")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, returning digests of the token ids and decoded texts."""
    codec = BytePairCodec(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        "length(trip.ids) div 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with source weights 5, 2, 1."""
    sizes = mixing.measure_sizes(read_table(spark, data_dir, "documents"))
    mixture = mixing.plan_mixture(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixture.assign(sizes).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 top-scoring bigrams and trigrams seen at least ten times."""
    config = CollocationConfig(max_words=3, min_count=10, subsumed_percent=50)
    docs = read_table(spark, data_dir, "documents")
    with small_batches(spark):
        return top_collocations(docs, COLLOCATIONS_PER_LANGUAGE, config)


COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), counts AS (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang, unnest([words[i:i + more] FOR i IN range(1, len(words) - more + 1)]) AS words
        FROM (SELECT *, unnest([0, 1, 2]) AS more FROM pieces))
    GROUP BY ALL
), candidates AS (
    FROM counts WHERE len(words) > 1 AND f >= 10
), inside AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using an exact Jaccard similarity join at 80% on five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    with small_batches(spark):
        return jaccard_components(docs, JaccardThreshold(shingle_words=5, percent=80))
