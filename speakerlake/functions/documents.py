"""Strict parsing of the JSON documents in the archive, and rewriting of transcripts."""

import json
import secrets
from json.encoder import encode_basestring_ascii

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.json_stream import refuse_constant
from speakerlake.functions.spectrum import N_FEATURES
from speakerlake.functions.sql import let
from speakerlake.functions.variants import VARIANT_MAP_TYPE

SENTENCE_FIELDS = "start_time double, end_time double, text string, speaker_name string"
MONOLOGUES = "monologues"
MONOLOGUE_FIELDS = "speaker struct<id string>, start double, end double"
MODEL_FIELDS = "labels array<variant>, weights array<array<double>>, bias array<double>"

TRANSCRIPT_INDENT = 4

# End-of-input sentinel. Randomly generated per process so it cannot collide with document content.
_END_SENTINEL = secrets.token_hex(16)


def parse_transcript_sentences(content: str = "content") -> Column:
    """Parse transcript sentences as `(start_ms, end_ms, text, speaker_name)`; null if invalid."""
    return F.expr(
        f"""transform({_json_array_sql(content, "sentences", SENTENCE_FIELDS)}, s -> struct(
            {_seconds_to_ms_sql("s.start_time")} AS start_ms, {_seconds_to_ms_sql("s.end_time")} AS end_ms,
            s.text, s.speaker_name))"""
    )


def parse_annotation_segments(content: str = "content") -> Column:
    """Parse an annotation's monologues as `(label, start_ms, end_ms)`; null if invalid."""
    return F.expr(
        f"""transform({_json_array_sql(content, MONOLOGUES, MONOLOGUE_FIELDS)}, m -> struct(
            m.speaker.id AS label,
            {_seconds_to_ms_sql("m.start")} AS start_ms, {_seconds_to_ms_sql("m.end")} AS end_ms))"""
    )


def parse_json_fields(content: str = "content") -> Column:
    """Parse exactly one JSON object into a map of VARIANTs; null for any other input.

    Trailing content is detected as in `_json_object_sql`. VARIANT has a size limit and rejects
    objects with duplicate keys; see `split_transcript` for such documents.
    """
    array_sql = f"""try_parse_json(concat('[', try_validate_utf8({content}), ',"{_END_SENTINEL}"]'))"""
    is_single_value = f"try_variant_get(items, '$[1]', 'string') = '{_END_SENTINEL}'"
    fields_sql = f"if({is_single_value}, try_variant_get(items, '$[0]', '{VARIANT_MAP_TYPE}'), NULL)"
    return F.expr(let(fields_sql, items=array_sql))


def split_transcript(content: str = "content") -> Column:
    """Split a transcript into JSON strings: one per item of `sentences`, and the rest as `head`.

    Returns null if the transcript is invalid. For duplicate keys, the last value is kept. Number
    literals are preserved verbatim.
    """

    def split_one(text: str | None) -> dict | None:
        number_hooks = {
            "parse_float": _RawJsonNumber,
            "parse_int": _RawJsonNumber,
            "parse_constant": refuse_constant,
        }
        try:
            head = json.loads(text or "", **number_hooks)
            if not (isinstance(head, dict) and isinstance(head.get("sentences"), list)):
                return None
            sentences = [
                _serialize_json(sentence, "") for sentence in head.pop("sentences")
            ]
            return {"head": _serialize_json(head, ""), "sentences": sentences}
        except (ValueError, RecursionError):
            return None

    def split_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"head": pa.string(), "sentences": pa.list_(pa.string())}
        )
        return pa.array(map(split_one, texts.to_pylist()), result_type)

    text = F.try_validate_utf8(content)
    return F.arrow_udf(split_batch, "head string, sentences array<string>")(text)


def invalid_document_reason(content: str, array_name: str) -> Column:
    """Return the reason why the `array_name` array could not be parsed from a document."""
    return F.expr(f"""CASE WHEN {content} = '' THEN 'empty'
                 WHEN {_json_object_sql(content, "unused string")} IS NULL THEN 'not_a_json_object'
                 ELSE 'no_{array_name}_array' END""")


def parse_linear_model(content: str = "content") -> Column:
    """Parse a model file as `(label, weights, bias)` entries sorted by label; null if malformed."""

    def is_finite_vector_sql(values: str, size: str) -> str:
        return (
            f"size({values}) = {size} AND forall({values}, v -> abs(v) < double('inf'))"
        )

    return F.expr(
        let(
            f"""CASE WHEN size(names) > 0 AND size(array_distinct(names)) = size(names)
                    AND forall(m.labels, v -> schema_of_variant(v) = 'STRING')
                    AND {is_finite_vector_sql("m.bias", "size(names)")} AND size(m.weights) = size(names)
                    AND forall(m.weights, w -> {is_finite_vector_sql("w", str(N_FEATURES))})
                THEN sort_array(transform(names, (name, i) ->
                    struct(name AS label, m.weights[i] AS weights, m.bias[i] AS bias))) END""",
            m=_json_object_sql(f"string({content})", MODEL_FIELDS),
            names="transform(m.labels, v -> string(v))",
        )
    )


def with_speaker_names(sessions_df: DataFrame) -> DataFrame:
    """Rewrite `content` as indented JSON, applying the `(sentence_index, speaker)` `names` entries.

    Number literals are preserved verbatim. Rows that already have an `error` get null content, and
    rows that fail to rewrite get an error. This uses a Python UDF because parsing with an explicit
    schema would drop unknown fields.
    """
    rewrite_udf = F.arrow_udf(_rewrite_transcripts, "content binary, error string")
    rewritten_df = sessions_df.withColumn(
        "_rewritten", rewrite_udf(F.expr("if(error IS NULL, content, NULL)"), "names")
    )
    updated_cols = {"content": F.col("_rewritten.content")}
    updated_cols["error"] = F.coalesce("error", "_rewritten.error")
    return rewritten_df.withColumns(updated_cols).drop("_rewritten")


def _rewrite_transcripts(contents: pa.Array, names: pa.Array) -> pa.Array:
    results = []
    for content, speaker_names in zip(contents.to_pylist(), names.to_pylist()):
        try:
            results.append(
                (content and _rewrite_speaker_names(content, speaker_names or ()), None)
            )
        # Catch any exception so that one bad document does not fail the rest of the batch.
        except Exception as error:
            results.append((None, f"rewrite_failed: {type(error).__name__}: {error}"))
    return pa.array(results, pa.struct({"content": pa.binary(), "error": pa.string()}))


class _RawJsonNumber(str):
    """A JSON number literal, preserved verbatim."""


def _rewrite_speaker_names(content: str, names: list[dict]) -> bytes:
    transcript = json.loads(
        content, parse_float=_RawJsonNumber, parse_int=_RawJsonNumber
    )
    sentences = transcript["sentences"]
    for entry in names:
        index = entry["sentence_index"]
        fields = sentences[index] if isinstance(sentences[index], dict) else {}
        sentences[index] = fields | {"speaker_name": entry["speaker"]}
    return _serialize_json(transcript, "\n").encode()


def _serialize_json(value: object, line_prefix: str) -> str:
    """Serialize like `json.dumps` with an indent, but preserve number literals verbatim."""
    value_type = type(value)
    if value_type is _RawJsonNumber:
        return value
    if value_type is str:
        return encode_basestring_ascii(value)
    if not value or value_type is bool:
        return json.dumps(value)
    item_prefix = line_prefix + " " * TRANSCRIPT_INDENT
    if value_type is list:
        brackets = "[]"
        items = [_serialize_json(item, item_prefix) for item in value]
    else:
        brackets = "{}"
        items = [
            f"{encode_basestring_ascii(k)}: {_serialize_json(v, item_prefix)}"
            for k, v in value.items()
        ]
    return f"{brackets[0]}{item_prefix}{f',{item_prefix}'.join(items)}{line_prefix}{brackets[1]}"


def _json_array_sql(content: str, name: str, fields: str) -> str:
    """Build SQL that extracts the array `name` from a JSON object. Non-object items become null.

    `from_json` returns null for the whole array if it contains such an item. The slower, more
    lenient VARIANT parser is used only as a fallback in that case.
    """
    array_type = f"array<struct<{fields}>>"
    fallback_sql = (
        f"try_variant_get(try_parse_json({content}), '$.{name}', '{array_type}')"
    )
    return let(
        f"if(document IS NULL, NULL, coalesce(document.{name}, {fallback_sql}))",
        document=_json_object_sql(content, f"{name} {array_type}"),
    )


def _json_object_sql(content: str, fields: str) -> str:
    """Build SQL that parses `fields` from exactly one JSON object; null for any other input.

    `from_json` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array with a sentinel, which parses as the second item only if there is no such content.
    """
    array_sql = f"""from_json(
        concat('[', try_validate_utf8({content}), ',{{"end_of_text":"{_END_SENTINEL}"}}]'),
        'array<struct<{fields}, end_of_text string>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_single_value = (
        f"size(items) = 2 AND get(items, 1).end_of_text = '{_END_SENTINEL}'"
    )
    return let(f"if({is_single_value}, items[0], NULL)", items=array_sql)


def _seconds_to_ms_sql(seconds: str) -> str:
    return f"try_cast(round({seconds} * 1000) AS bigint)"
