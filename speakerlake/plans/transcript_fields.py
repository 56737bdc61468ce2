"""Parse transcripts with a user-supplied nested schema, preserving undeclared fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from speakerlake.functions.documents import (
    parse_json_fields,
    split_transcript,
    invalid_document_reason,
)
from speakerlake.functions.variants import (
    VARIANT_MAP_TYPE,
    VARIANT_ARRAY_TYPE,
    cast_variant_strict,
    variant_map_to_struct,
)
from speakerlake.scratch import checkpoint
from speakerlake.session import changed_settings, run_concurrently
from speakerlake.sources.outputs import save_table
from speakerlake.sources.reports import write_quarantine

# With shredding, an integer in a field that also holds decimals would be read back as a decimal.
_NO_VARIANT_SHREDDING = {"spark.sql.variant.writeShredding.enabled": "false"}


def store_transcript_fields(
    files: DataFrame, schema: str | StructType, output: str
) -> DataFrame:
    """Parse a table or folder of transcript files into `{output}/transcripts` and return the table.

    Each row holds the file's `path` and a `document` matching `schema`, which may be arbitrarily
    nested. Declared fields that are missing or have the wrong type are null. Each object keeps its
    undeclared fields in a VARIANT `other_fields`, queryable without Python or the source files:

        sentences = explode_transcript_sentences(stored)
        sentences.selectExpr("sentence.text", "sentence.other_fields:start_time::double")

    Files that are not a single JSON object with a `sentences` array go to the quarantine table
    'transcripts'. No shuffle is required.
    """
    document_schema = _ensure_sentences_field(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    parsed = files.select(
        "path", "content", F.explode(F.array(parse_json_fields())).alias("fields")
    )
    sentences = F.expr(
        f"explode(array(try_cast(try_element_at(fields, 'sentences') AS {VARIANT_ARRAY_TYPE})))"
    )
    parsed = parsed.withColumn("sentences", sentences)
    documents = _cast_to_documents(
        parsed.where("sentences IS NOT NULL"), document_schema
    )

    # Some valid files cannot be parsed as one VARIANT: they are too large or have duplicate keys.
    fallback_columns = (
        "path",
        split_transcript(),
        invalid_document_reason("content", "sentences"),
    )
    unparsed = parsed.where("sentences IS NULL").select(*fallback_columns)
    unparsed = checkpoint(unparsed.toDF("path", "parts", "reason"))
    documents = documents.union(
        _cast_to_documents(_parse_in_parts(unparsed), document_schema)
    )
    with changed_settings(files.sparkSession, _NO_VARIANT_SHREDDING):
        stored, _ = run_concurrently(
            files.sparkSession,
            lambda: save_table(documents, f"{output}/transcripts"),
            lambda: write_quarantine(
                output, "transcripts", file=unparsed.where("parts IS NULL")
            ),
        )
    return stored


def explode_transcript_sentences(transcripts: DataFrame) -> DataFrame:
    """Return one row per `sentence` with `path`, `sentence_index` and the rest of `document`."""
    return transcripts.select(
        "path",
        F.col("document").dropFields("sentences").alias("document"),
        F.col("document.sentences"),
    ).select(
        "path",
        "document",
        F.posexplode("sentences").alias("sentence_index", "sentence"),
    )


def _ensure_sentences_field(schema: StructType) -> StructType:
    if "sentences" not in schema.names:
        return StructType([*schema, StructField("sentences", ArrayType(StructType()))])
    if not isinstance(schema["sentences"].dataType, ArrayType):
        raise ValueError(
            "The schema must declare `sentences` as an array, or not at all."
        )
    return schema


def _cast_to_documents(parsed: DataFrame, schema: StructType) -> DataFrame:
    sentence_type = schema["sentences"].dataType.elementType
    sentences = F.transform(
        "sentences", lambda sentence: cast_variant_strict(sentence, sentence_type)
    )
    document = variant_map_to_struct(F.col("fields"), schema, sentences=sentences)
    return parsed.select("path", document.alias("document"))


def _parse_in_parts(unparsed: DataFrame) -> DataFrame:
    return unparsed.dropna(subset="parts").selectExpr(
        "path",
        f"cast(parse_json(parts.head) AS {VARIANT_MAP_TYPE}) AS fields",
        "transform(parts.sentences, sentence -> parse_json(sentence)) AS sentences",
    )
