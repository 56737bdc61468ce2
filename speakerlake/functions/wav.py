"""Decode, slice and encode 16-bit PCM WAV audio without leaving the JVM.

Decoded audio is represented by three columns: `pcm` (the interleaved sample bytes), `sample_rate`
and `channels`.

A file starts with 'RIFF', a length and 'WAVE', followed by RIFF chunks: a 4-byte tag, a 4-byte
length and a body padded to an even size. The 'data' body holds the samples. The 'fmt ' body has the
encoding at byte 0, the channel count at 2, the sample rate at 4, the bits per sample at 14 and, if
the encoding is "extensible", the actual encoding at 24. Integers are little-endian.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from speakerlake.functions.sql import let

# RIFF WAVE format constants.
SAMPLE_BYTES = 2
CANONICAL_HEADER_BYTES = 44
PCM_FORMAT = 0x0001
EXTENSIBLE_FORMAT = 0xFFFE


def parse_metadata(content: str) -> Column:
    """Parse a WAV header into `problem`, `channels`, `sample_rate`, `n_frames` and `duration_ms`.

    If the file cannot be decoded, `problem` holds the reason and the other columns are null.
    """
    fields = "struct(h.problem, h.channels, h.sample_rate, h.n_frames, h.duration_ms)"
    return F.expr(f"inline(array({let(fields, wav=content, h=_parse_header_sql())}))")


def decode(content: str) -> Column:
    """Decode a whole WAV file into `problem`, `channels`, `sample_rate` and `pcm` columns."""
    fields = f"""struct(h.problem, h.channels, h.sample_rate,
        substring(wav, h.data_at + 1, int(h.n_frames * h.channels * {SAMPLE_BYTES})) AS pcm)"""
    return F.expr(f"inline(array({let(fields, wav=content, h=_parse_header_sql())}))")


def split_into_chunks(content: str, length_ms: int) -> Column:
    """Explode a short file, such as a clip, into one row per consecutive `length_ms` audio chunk.

    The columns are `piece` (the zero-based chunk index), the file's `problem`, `channels`,
    `sample_rate` and `duration_ms`, and `pcm`. The last chunk is truncated at the end of the file.
    A file that cannot be decoded yields a single row with only `piece` and `problem` set.
    """
    start = byte_offset_sql(f"n * {length_ms}", "h.")
    end = byte_offset_sql(f"least((n + 1) * {length_ms}, h.duration_ms)", "h.")
    chunks = f"""transform(sequence(0, coalesce(h.duration_ms, 0) div {length_ms}), n -> struct(
        n AS piece, h.problem, h.channels, h.sample_rate, h.duration_ms,
        substring(wav, int(h.data_at + {start} + 1), int({end} - {start})) AS pcm))"""
    return F.expr(f"inline({let(chunks, wav=content, h=_parse_header_sql())})")


def byte_offset_sql(ms: str, qualifier: str = "") -> str:
    """Return SQL for the byte offset within the PCM data of the frame at `ms`."""
    return f"((({ms}) * {qualifier}sample_rate) div 1000 * {qualifier}channels * {SAMPLE_BYTES})"


def encode() -> Column:
    """Encode the `pcm`, `sample_rate` and `channels` columns as a WAV file."""
    parts = [
        _tag_literal_sql("RIFF"),
        _write_uint_sql(f"length(pcm) + {CANONICAL_HEADER_BYTES - 8}", 4),
        _tag_literal_sql("WAVE"),
        _tag_literal_sql("fmt "),
        _write_uint_sql("16", 4),
        _write_uint_sql(f"{PCM_FORMAT}", 2),
        _write_uint_sql("channels", 2),
        _write_uint_sql("sample_rate", 4),
        _write_uint_sql(f"bigint(sample_rate) * channels * {SAMPLE_BYTES}", 4),
        _write_uint_sql(f"channels * {SAMPLE_BYTES}", 2),
        _write_uint_sql(f"{8 * SAMPLE_BYTES}", 2),
        _tag_literal_sql("data"),
        _write_uint_sql("length(pcm)", 4),
        "pcm",
    ]
    return F.expr(f"concat({', '.join(parts)})")


def extract_pcm(audio: str) -> Column:
    """Return the PCM bytes of a file produced by `encode`."""
    return F.expr(f"substring({audio}, {CANONICAL_HEADER_BYTES + 1})")


def _parse_header_sql() -> str:
    """Return SQL that parses the audio format and data offset from the binary value `wav`."""
    return let(
        """named_struct(
            'problem', fault,
            'channels', if(fault IS NULL, declared.channels, NULL),
            'sample_rate', if(fault IS NULL, declared.rate, NULL),
            'n_frames', frames,
            'duration_ms', if(fault IS NULL, frames * 1000 div declared.rate, NULL),
            'data_at', found.data)""",
        found=_find_riff_chunks_sql(),
        declared=_parse_format_sql(),
        fault=_validation_error_sql(),
        frames=f"""if(fault IS NULL,
            declared.data_bytes div ({SAMPLE_BYTES} * declared.channels), NULL)""",
    )


def _parse_format_sql() -> str:
    """Return SQL that reads the format fields and chunk sizes using the offsets in `found`."""
    return f"""named_struct(
        'encoding', if({_read_uint_sql("found.fmt", 2)} = {EXTENSIBLE_FORMAT},
                       {_read_uint_sql("found.fmt + 24", 2)}, {_read_uint_sql("found.fmt", 2)}),
        'channels', int({_read_uint_sql("found.fmt + 2", 2)}),
        'rate', try_cast({_read_uint_sql("found.fmt + 4", 4)} AS int),
        'bits', {_read_uint_sql("found.fmt + 14", 2)},
        'format_bytes', {_read_uint_sql("found.fmt - 4", 4)},
        'data_bytes', {_read_uint_sql("found.data - 4", 4)})"""


def _validation_error_sql() -> str:
    return f"""CASE
        WHEN wav IS NULL THEN 'no_audio'
        WHEN length(wav) = 0 THEN 'empty'
        WHEN found IS NULL THEN 'not_wav'
        WHEN found.fmt IS NULL OR found.data IS NULL
            OR least(declared.format_bytes, length(wav) - found.fmt) < 16 THEN 'incomplete_header'
        WHEN declared.encoding IS DISTINCT FROM {PCM_FORMAT} OR declared.bits != {8 * SAMPLE_BYTES}
            OR declared.channels = 0 OR coalesce(declared.rate, 0) = 0 THEN 'not_16_bit_pcm'
        WHEN found.data + declared.data_bytes > length(wav) THEN 'cut_off' END"""


def _find_riff_chunks_sql() -> str:
    """Return SQL for the body offsets of the 'fmt ' and 'data' chunks (null if not a WAV file).

    Most files have a 16-byte format chunk followed by the data chunk, so a fast path skips the scan.
    """
    return f"""CASE
        WHEN NOT ({_has_tag_sql("0", "RIFF")} AND {_has_tag_sql("8", "WAVE")}) THEN NULL
        WHEN length(wav) >= {CANONICAL_HEADER_BYTES}
            AND substring(wav, 13, 8) = {_tag_literal_sql("fmt ")} || X'10000000' AND {_has_tag_sql("36", "data")}
            THEN {_walk("0", "20", str(CANONICAL_HEADER_BYTES))}
        ELSE {_scan_riff_chunks_sql()} END"""


def _scan_riff_chunks_sql() -> str:
    """Return SQL that scans the RIFF chunks for the 'fmt ' and 'data' body offsets.

    `aggregate` cannot exit early, so the scan runs in batches of increasing size, each evaluated
    only if needed. The last batch is large enough for a file made up entirely of empty chunks.
    """

    def is_done_sql(state: str) -> str:
        return f"({state}.fmt + {state}.data IS NOT NULL OR {state}.next > length(wav) - 8)"

    padded_size = f"({_read_uint_sql('walk.next + 4', 4)} + 1) div 2 * 2"
    next_state = _walk(
        f"int(least(walk.next + 8 + {padded_size}, length(wav)))",
        f"coalesce(walk.fmt, if({_has_tag_sql('walk.next', 'fmt ')}, walk.next + 8, NULL))",
        f"coalesce(walk.data, if({_has_tag_sql('walk.next', 'data')}, walk.next + 8, NULL))",
    )
    return f"""aggregate(
        array(4, 64, length(wav) div 8),
        {_walk("12", "int(NULL)", "int(NULL)")},
        (so_far, hops) -> if({is_done_sql("so_far")}, so_far,
            aggregate(sequence(1, hops), so_far, (walk, i) -> if({is_done_sql("walk")}, walk, {next_state}))))
        """


def _walk(next_offset: str, fmt_offset: str, data_offset: str) -> str:
    return f"named_struct('next', {next_offset}, 'fmt', {fmt_offset}, 'data', {data_offset})"


def _tag_literal_sql(tag: str) -> str:
    return f"binary('{tag}')"


def _has_tag_sql(offset: str, tag: str) -> str:
    return f"substring(wav, {offset} + 1, 4) = {_tag_literal_sql(tag)}"


def _read_uint_sql(offset: str, width: int) -> str:
    """Return SQL that reads a little-endian unsigned integer at a zero-based offset in `wav`."""
    big_endian_bytes = ", ".join(
        f"substring(wav, {offset} + {n}, 1)" for n in range(width, 0, -1)
    )
    return f"bigint(conv(hex(concat({big_endian_bytes})), 16, 10))"


def _write_uint_sql(value: str, width: int) -> str:
    """Return SQL that encodes an unsigned integer as little-endian bytes."""
    byte_swapped = " | ".join(
        f"shiftleft(shiftright(bigint({value}), {8 * n}) & 255, {8 * (width - 1 - n)})"
        for n in range(width)
    )
    return f"unhex(lpad(hex({byte_swapped}), {2 * width}, '0'))"
