"""Training audio storage: datasets partitioned by split, and their source chunks by origin."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.sources import schemas
from speakerlake.sources.files import glob_paths, not_a_glob
from speakerlake.sources.outputs import OutputTable
from speakerlake.sources.tables import LARGE_ROW_PARQUET_OPTIONS

ORIGINS = ("annotation", "clip")


def dataset_table(spark: SparkSession, folder: str) -> OutputTable:
    """Return a dataset's underlying table, for jobs that append to it incrementally."""
    return OutputTable(
        spark, folder, schemas.DATASET, ["split"], options=LARGE_ROW_PARQUET_OPTIONS
    )


def write_dataset(examples_df: DataFrame, folder: str) -> None:
    """Write examples and their audio partitioned by split, overwriting any existing dataset."""
    dataset_table(examples_df.sparkSession, folder).replace(examples_df)


def read_dataset(
    spark: SparkSession, folder: str, split: str | None = None
) -> DataFrame:
    """Read a dataset, or a single split of it using partition pruning.

    Raises `FileNotFoundError` if no write to the folder has ever completed.
    """
    if not glob_paths(
        spark, f"{not_a_glob(folder)}/{{_SUCCESS,_appended,split=*,*.parquet}}"
    ):
        raise FileNotFoundError(f"{folder} holds no dataset.")
    examples_df = dataset_table(spark, folder).read()
    return examples_df if split is None else examples_df.where(F.col("split") == split)


def write_chunks(chunks_df: DataFrame, folder: str, origin: str) -> DataFrame:
    """Overwrite only the given origin's chunks and return the stored rows.

    A non-null `problem` marks chunks that could not be extracted. `read_chunks` skips those rows.
    """
    table = _chunk_table(chunks_df.sparkSession, folder, origin)
    table.replace(chunks_df)
    return table.read()


def read_chunks(spark: SparkSession, folder: str, *origins: str) -> DataFrame:
    """Read the valid chunks for the given origins, defaulting to all origins."""
    chunk_dfs = [
        _chunk_table(spark, folder, origin).read() for origin in origins or ORIGINS
    ]
    valid_df = reduce(DataFrame.unionByName, chunk_dfs).where("problem IS NULL")
    return valid_df.drop("problem", "n_missing")


def _chunk_table(spark: SparkSession, folder: str, origin: str) -> OutputTable:
    if origin not in ORIGINS:
        raise ValueError(f"The origin must be one of {ORIGINS}, not {origin!r}.")
    return OutputTable(
        spark, f"{folder}/{origin}", schemas.CUTS, options=LARGE_ROW_PARQUET_OPTIONS
    )
