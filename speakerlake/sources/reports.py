"""Job report tables: results, errors and quarantined input."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speakerlake.functions.paths import ERRORS_NAME, results_name
from speakerlake.functions.times import TimeLike
from speakerlake.sources import schemas
from speakerlake.sources.outputs import OutputTable
from speakerlake.sources.storage import Folder

_BATCHES_PER_FILE = 16

# RFC 4180 CSV, compatible with spreadsheets and pandas. Whitespace in values is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def results_table(
    spark: SparkSession,
    folder: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> OutputTable:
    """Return the results table for a date range, with one row per annotated session."""
    return OutputTable(spark, f"{folder}/{results_name(start, end)}", schemas.RESULTS)


def errors_table(spark: SparkSession, folder: str) -> OutputTable:
    """One CSV line, `transcript,error`, for each session that could not be annotated."""
    return OutputTable(
        spark,
        f"{folder}/{ERRORS_NAME}",
        schemas.ERRORS,
        file_format="csv",
        options=_CSV_OPTIONS,
        # Distinguish quoted empty strings from nulls.
        read_options={"nullValue": "\0"},
    )


def copy_reports(
    outcomes_df: DataFrame,
    folder: Folder,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> None:
    """Write results and errors tables from persisted outcomes to a new folder, using its options.

    Spark's writers only use the session's credentials, so tasks write these files directly, as they
    do for transcripts. Task retries rewrite the same files, and `_SUCCESS` is written last.
    """
    results_schema, errors_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (schemas.RESULTS, schemas.ERRORS)
    )
    table_specs = [
        (ERRORS_NAME, "csv", errors_schema, True, _serialize_csv),
        (
            results_name(start, end),
            "parquet",
            results_schema,
            False,
            _serialize_parquet,
        ),
    ]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, file_batches in enumerate(batched(batches, _BATCHES_PER_FILE)):
            part_name = f"part-{TaskContext.get().partitionId():05d}-{file_index}"
            rows = pa.Table.from_batches(file_batches)
            for name, suffix, schema, has_error, serialize in table_specs:
                if len(
                    report_rows := rows.filter(
                        pc.equal(rows["error"].is_valid(), has_error)
                    )
                ):
                    content = serialize(report_rows.select(schema.names).cast(schema))
                    folder.write(f"{name}/{part_name}.{suffix}", content)
        yield from ()

    report_df = outcomes_df.select(*results_schema.names, *errors_schema.names)
    report_df.mapInArrow(write_batches, "unused int").write.format("noop").mode(
        "append"
    ).save()
    for name, suffix, schema, _, serialize in table_specs:
        if not folder.has_folder(name):
            folder.write(f"{name}/part-00000.{suffix}", serialize(schema.empty_table()))
        folder.write(f"{name}/_SUCCESS", b"")


def quarantine_table(spark: SparkSession, folder: str, source: str) -> OutputTable:
    """Return the table of rejected records and rejection reasons for one source of a job."""
    return OutputTable(spark, f"{folder}/quarantine/{source}", schemas.REJECTS)


def to_quarantine_rows(**dfs_by_kind: DataFrame) -> DataFrame:
    """Union DataFrames with `path`, `reason` and optional indexes into the quarantine schema."""
    schema = StructType.fromDDL(schemas.REJECTS)
    dfs = [
        df.withColumn("kind", F.lit(kind)).to(schema)
        for kind, df in dfs_by_kind.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def write_quarantine(folder: str, source: str, **dfs_by_kind: DataFrame) -> None:
    """Write the rejected records for one source, replacing those from any previous run."""
    rejects_df = to_quarantine_rows(**dfs_by_kind)
    quarantine_table(rejects_df.sparkSession, folder, source).replace(rejects_df)


def _serialize_parquet(rows: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    pq.write_table(rows, sink)
    return sink.getvalue()


def _serialize_csv(rows: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    sink.write(f"{','.join(rows.column_names)}\n".encode())
    csv.write_csv(rows, sink, csv.WriteOptions(include_header=False))
    return sink.getvalue()
