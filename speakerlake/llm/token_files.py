"""Store token ids in Arrow files that a trainer can memory-map for zero-copy random access.

Documents are concatenated in ascending `doc_id` order, each followed by an end-of-document id, and
packed into fixed-length sequences. A folder holds one Arrow IPC file per shard and
`manifest.parquet`, which lists the shards and is written last. A file has one row per sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a large vocabulary
    attention_mask  fixed-size list of bool; false only for the padding at the end of a shard
    doc_ids         ids of the documents that start in the sequence
    doc_starts      start offset of each of those documents within the sequence

All record batches in a file except the last have the same number of rows, so locating a sequence
takes a single division.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speakerlake.llm.pretokens import CachedEncoder, pack_ids
from speakerlake.llm.tasks import WorkerSingleton, chunk_slices, sanitize_text
from speakerlake.llm.vocabularies import read_vocabulary
from speakerlake.sources.files import require_empty_folder, qualify_path
from speakerlake.sources.storage import Folder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_SHARD_SCHEMA = "path string, n_documents bigint, n_tokens bigint, n_sequences bigint"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, first_token bigint, first_sequence bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> DataFrame:
    """Tokenize all texts, write the shards to a new `folder`, and return its manifest.

    The texts are range-partitioned by id in a single shuffle, and each task streams one shard; a
    retried task rewrites the same file. A null or empty text produces only `end_id`. Null ids sort
    first, rows with duplicate ids are all written, ordered by text, and empty input produces an
    empty manifest. Other columns are ignored. `tokenizer_path` is any file supported by
    `read_vocabulary`.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_path)
    root = require_empty_folder(spark, folder)
    max_token_id = max(end_id, vocabulary.largest_id)
    schema = _file_schema(
        pa.uint16() if max_token_id < 1 << 16 else pa.uint32(), sequence_length
    )
    encoder = WorkerSingleton(
        spark, lambda vocab: CachedEncoder(vocab.new_encoder(), vocab.cut), vocabulary
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"shard-{TaskContext.get().partitionId():07d}.arrow"
        with Folder(root).create(path) as file, pa.ipc.new_file(file, schema) as writer:
            packer = _SequencePacker(writer, schema, end_id, sequences_per_batch)
            for batch in chain([first_batch], batches):
                for chunk in chunk_slices(batch["text"]):
                    packer.add(
                        batch["doc_id"][chunk],
                        encoder.get().encode(batch["text"][chunk]),
                    )
            shard_stats = packer.finish()
        yield pa.RecordBatch.from_pylist([{"path": path, **shard_stats}])

    shards = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", sanitize_text("text"))
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per task.
    cumulative_window = Window.orderBy("path")
    shards.withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - F.col("n_sequences"),
        }
    ).write.parquet(f"{root}/manifest.parquet")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard. `first_token` is its global token offset, excluding padding."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in a folder of shards as `(doc_id, start, n_tokens, ids)`.

    `start` is the total token count of all earlier documents. `ids` holds the document's token ids,
    including the end-of-document id, as little-endian unsigned 32-bit integers.
    """
    root = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with Folder(root).open(shard["path"]) as file:
                yield from _unpack_documents(
                    pa.ipc.open_file(file), shard["first_token"]
                )

    manifest = read_manifest(spark, root)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Random access to the `(ids, mask)` pairs of one shard on a mounted disk, for training.

    `ids` is a NumPy array and `mask` an Arrow boolean array; both are zero-copy views of the
    memory-mapped file.
    """

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(pa.memory_map(path))
        last_index = self._reader.num_record_batches - 1
        self._per_batch = self._reader.get_batch(0).num_rows
        self._length = (
            last_index * self._per_batch + self._reader.get_batch(last_index).num_rows
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row = divmod(range(self._length)[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        ids = batch["input_ids"][row].values
        mask = batch["attention_mask"][row].values
        return ids.to_numpy(zero_copy_only=True), mask


def _file_schema(id_type: pa.DataType, sequence_length: int) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_starts": pa.list_(pa.int32()),
        }
    )


class _SequencePacker:
    """Packs a stream of documents into record batches, buffering less than one batch."""

    def __init__(
        self,
        writer: pa.RecordBatchFileWriter,
        schema: pa.Schema,
        end_id: int,
        batch_rows: int,
    ):
        self._writer = writer
        self._schema = schema
        self._end_id = end_id
        self._length = schema.field("input_ids").type.list_size
        self._batch_rows = batch_rows
        self._ids = np.empty(
            0, schema.field("input_ids").type.value_type.to_pandas_dtype()
        )
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self._sizes = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, encoded: pa.ListArray) -> None:
        offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy()
        ids = np.insert(ids.astype(self._ids.dtype), offsets[1:], self._end_id)
        starts = len(self._ids) + np.arange(len(doc_ids)) + offsets[:-1]
        self._ids, self._starts = np.append(self._ids, ids), np.append(
            self._starts, starts
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= self._batch_rows * self._length:
            self._write(self._batch_rows)

    def finish(self) -> dict[str, int]:
        if len(self._ids):
            self._write(-(-len(self._ids) // self._length))
        return self._sizes

    def _write(self, n_rows: int) -> None:
        capacity = n_rows * self._length
        ids = self._ids[:capacity]
        doc_offsets = np.searchsorted(
            self._starts, np.arange(n_rows + 1) * self._length
        )
        n_docs = int(doc_offsets[-1])
        padded = np.pad(ids, (0, capacity - len(ids)), constant_values=self._end_id)
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(capacity) < len(ids), self._length
            ),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                doc_offsets, np.int32(self._starts[:n_docs] % self._length)
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = self._ids[capacity:], self._starts[n_docs:] - capacity
        self._doc_ids = self._doc_ids[n_docs:]
        for name, increment in zip(self._sizes, (n_docs, len(ids), n_rows)):
            self._sizes[name] += increment


def _unpack_documents(
    reader: pa.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble a shard's documents. A batch's last document may continue in the next batch."""
    ids = np.empty(0, np.uint32)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    sequence_length = reader.schema.field("input_ids").type.list_size
    for batch_index in range(reader.num_record_batches):
        batch = reader.get_batch(batch_index)
        row_indices = batch["doc_starts"].value_parent_indices()
        starts_in_row = batch["doc_starts"].flatten()
        starts = np.append(
            starts,
            len(ids)
            + row_indices.to_numpy() * sequence_length
            + starts_in_row.to_numpy(),
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        ids = np.append(
            ids, batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        is_last = batch_index == reader.num_record_batches - 1
        offsets = np.append(starts, len(ids)) if is_last else starts
        n_complete = len(offsets) - 1
        n_consumed = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[:n_complete],
                "start": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_ids(pa.ListArray.from_arrays(offsets, ids)),
            }
        )
        ids = ids[n_consumed:]
        starts = starts[n_complete:] - n_consumed
        doc_ids = doc_ids[n_complete:]
        token_offset += n_consumed
