"""Deleting runs of lines that occurred earlier in the corpus, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.sql import let
from speakerlake.operators.joins import keep_listed, allow_skew_join
from speakerlake.scratch import scratch_table

# A run is long enough to be deleted if it has this many lines, or this many characters.
MIN_LINES = 3
MIN_CHARS = 200

# A row is told from others with the same id by a hash of its text.
_ROW_KEY_COLUMNS = ["doc_id", "version"]
_SPLIT_LINES_SQL = r"split(text, '\n')"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """`docs` without the lines that belong to a long run which also occurs earlier.

    Lines end at a line feed and are compared exactly. A run is a stretch of consecutive lines,
    blank ones aside, and is long with `min_lines` lines or `min_chars` characters; a short line
    that recurs by itself, such as a heading, stays. Earlier means in a document with a smaller id,
    or further up in the same one, so the first occurrence of every line survives. Blank lines go
    only if they lie inside a deleted run.

    Every row and column stays, `text` is rewritten, and `removed_lines` lists the deleted line
    numbers from 0, replacing any column of that name. Null texts, and rows without an id, are left
    as they are. Rows that repeat both id and text count as one, and get the same result.
    """
    identified = docs.where("doc_id IS NOT NULL")
    lines = scratch_table(hash_lines(identified))
    anchors = _find_anchors(winnow(lines, min_lines, min_chars))
    runs = scratch_table(
        _extend_anchors(anchors.join(lines, _ROW_KEY_COLUMNS), min_lines, min_chars)
    )

    rewritten = (
        identified.selectExpr("struct(*) AS row", "doc_id", "xxhash64(text) AS version")
        .join(
            _find_lines_to_remove(runs).hint("shuffle_hash"), _ROW_KEY_COLUMNS, "left"
        )
        .selectExpr("row", "removed", "row.text")
    )
    none = F.expr("CAST(array() AS array<int>)")
    changed = F.col("row").withField("text", F.expr(_remove_lines_sql("removed")))
    changed = changed.withField("removed_lines", F.coalesce("removed", none))
    untouched = docs.where("doc_id IS NULL").withColumn("removed_lines", none)
    return rewritten.select(changed.alias("row")).select("row.*").union(untouched)


def recover_original_texts(trimmed: DataFrame, sources: DataFrame) -> DataFrame:
    """`(doc_id, text)` of those `sources` that have become a row of `trimmed` by losing lines.

    A source counts only if it has the row's id and all of its lines, so one that merely shares the
    id does not. Only hashes of lines are shuffled.
    """

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        lines = f"transform({_SPLIT_LINES_SQL}, line -> hash(line)) AS {name}"
        return rows.selectExpr("doc_id", "xxhash64(text) AS version", lines)

    before = hashed(sources, "before").distinct()
    after = hashed(trimmed, "after").drop("version").distinct()
    has_lost_lines = (
        "size(after) < size(before) AND size(array_except(after, before)) = 0"
    )
    cut = before.join(after, "doc_id").where(has_lost_lines).select(_ROW_KEY_COLUMNS)
    versions = sources.selectExpr("doc_id", "text", "xxhash64(text) AS version")
    return keep_listed(versions, cut).drop("version")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Each row's `lines` that are not blank, with two hashes: 64 bits collide in a large corpus."""
    described = (
        "struct(xxhash64(line) AS hash, xxhash64(1, line) AS second_hash, "
        "length(line) AS n_chars, number AS number)"
    )
    filled = rf"if(line RLIKE '[^\\x20\\x09-\\x0D]', {described}, NULL)"
    return docs.select("doc_id", "text").selectExpr(
        "doc_id",
        "xxhash64(text) AS version",
        f"array_compact(transform({_SPLIT_LINES_SQL}, (line, number) -> {filled})) AS lines",
    )


def winnow(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """`(doc_id, version, at, fingerprint)`: the least line hash of every window, once per line.

    A window is the shortest long run from a line on. Two equal long runs hold an equal window, so
    they are sure to share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    is_window = _is_long_run_sql("slice(lines, start + 1, n)", min_lines, min_chars)
    window_size = f"array_min(filter(sequence(1, {min_lines}), n -> {is_window}))"
    window = f"slice(lines, start + 1, {window_size})"
    least = f"array_min(transform({window}, (l, k) -> struct(l.hash AS hash, k AS k)))"
    minima = f"array_distinct(array_compact(transform(lines, (line, start) -> start + {least}.k)))"
    return lines.selectExpr(
        *_ROW_KEY_COLUMNS,
        f"inline(transform({minima}, p -> struct(p AS at, lines[p].hash AS fingerprint)))",
    )


def _find_anchors(fingerprints: DataFrame) -> DataFrame:
    """Join positions on their fingerprint: each row's `anchors`, which match another position."""
    fingerprints = scratch_table(fingerprints)
    shared = (
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    matched = fingerprints.join(allow_skew_join(shared), "fingerprint")
    return matched.groupBy(*_ROW_KEY_COLUMNS).agg(F.collect_set("at").alias("anchors"))


def _extend_anchors(anchored: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Extend each anchor up and down into every long run of up to `min_lines` lines, or two.

    Positions match over such a run if it has the same hash at both. That spares pairing them, which
    a line shared by a third of the corpus would not allow. A longer match is a chain of these runs.
    """
    sizes = range(1, max(min_lines, 2) + 1)
    reaches = ", ".join(
        f"struct({up} AS up, {n} AS n)" for n in sizes for up in range(n)
    )
    described = (
        "struct(xxhash64(run.hash) AS hash, xxhash64(run.second_hash) AS second_hash, "
        "run[0].number AS first, element_at(run, -1).number AS last)"
    )
    extended = let(
        f"if({_is_long_run_sql('run', min_lines, min_chars)}, {described}, NULL)",
        run="slice(lines, p - reach.up + 1, reach.n)",
    )
    within = f"filter(array({reaches}), r -> p - r.up BETWEEN 0 AND size(lines) - r.n)"
    runs = f"flatten(transform(anchors, p -> transform({within}, reach -> {extended})))"
    return anchored.selectExpr(*_ROW_KEY_COLUMNS, f"inline(array_compact({runs}))")


def _find_lines_to_remove(runs: DataFrame) -> DataFrame:
    """For each row, the lines `removed` because one of its runs is not the first with its hash."""
    key = ["hash", "second_hash"]
    place = F.struct(*_ROW_KEY_COLUMNS, "first")
    firsts = runs.groupBy(key).agg(
        F.min(place).alias("earliest"), F.max(place).alias("latest")
    )
    repeated = allow_skew_join(firsts.where("earliest < latest").drop("latest"))
    later = runs.join(repeated, key).where(place > F.col("earliest"))
    numbers = later.select(
        *_ROW_KEY_COLUMNS, F.explode(F.sequence("first", "last")).alias("number")
    )
    return numbers.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )


def _is_long_run_sql(run: str, min_lines: int, min_chars: int) -> str:
    n_chars = f"aggregate({run}, 0L, (total, part) -> total + part.n_chars)"
    return f"(size({run}) >= {min_lines} OR {n_chars} >= {min_chars})"


def _remove_lines_sql(removed: str) -> str:
    kept = f"array_except(sequence(0, size(parts) - 1), {removed})"
    rebuilt = let(
        rf"array_join(transform({kept}, n -> parts[n]), '\n')", parts=_SPLIT_LINES_SQL
    )
    return f"if({removed} IS NULL, text, {rebuilt})"
