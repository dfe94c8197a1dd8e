"""Token ids of a corpus as compact files that are read in parallel.

A folder of token files holds two Parquet tables. `frequencies` has the count
of every id in the whole corpus; encoder and decoder derive the same shares
from it. `blocks` has the ids, in ascending order of doc_id: each row codes
some `BLOCK_IDS` ids of consecutive whole documents by an asymmetric numeral
system with interleaved lanes, apart from all other rows, with checkpoints from
which decoding can begin and a checksum of the coded bytes. A longer document
is a block by itself.

Documents are encoded once and stored; what is sorted afterwards are ids, in
two bytes each where the vocabulary allows it, not texts.

Rows: null and empty texts have no ids but the one that ends each document.
Documents without doc_id come first. Rows that share a doc_id are kept, one
after another. Other columns are not stored. A damaged block fails with its
first doc_id instead of giving wrong ids. An empty table has no blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches
from mercator.llm.interleaved_ans import CodedBlock, FrequencyTable, decode, encode
from mercator.llm.stored import stored
from mercator.llm.token_ids import text_encoder

BLOCK_IDS = 1 << 20
END_ID = 0

_BLOCK = "part int, start long, n_ids int, lanes int, doc_ids array<{}>, counts array<int>, at array<long>, states binary, words binary, crc32 long"


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """doc_id and `ids`, the text's ids and `end_id` in two or four bytes each, lowest byte first."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = text_encoder(shared.value).encode(batch.column(text))
        ids = np.insert(ids, np.cumsum(counts), end_id).astype(_id_type(text_encoder(shared.value).vocabulary_size))
        ends = np.append(0, np.cumsum(counts + 1)) * ids.itemsize
        rows = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), rows.cast(pa.binary())], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", text), encode_batch, {"doc_id": docs.schema["doc_id"].dataType, "ids": T.BinaryType()}, keep=False)


def _id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def _flat(column: pa.Array, id_type: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of an Arrow column of binary values, and how many each value has."""
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    ids = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(id_type) if data else np.zeros(0, id_type)
    return ids, np.diff(ends) // ids.itemsize


def count_ids(tokens: DataFrame, id_type: str) -> DataFrame:
    """How often each id occurs, over all rows of `tokens` (ids)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(_flat(batch.column("ids"), id_type)[0], minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        present = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts[present])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _frequency_table(frequencies: DataFrame) -> FrequencyTable | None:
    """The table has one row for each id of the vocabulary at most."""
    found = frequencies.toArrow()
    if not found.num_rows:
        return None
    counts = np.zeros(found["id"].to_numpy().max() + 1, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return FrequencyTable(counts)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID, text: str = "text") -> None:
    """Encode all documents (doc_id, text) and write them to the new `folder`."""
    spark = docs.sparkSession
    id_type = _id_type(text_encoder(vocabulary).vocabulary_size)
    tokens = stored(encode_documents(docs, vocabulary, end_id, text), "tokens")
    count_ids(tokens, id_type).coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(_frequency_table(spark.read.parquet(f"{folder}/frequencies")))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, start = [], 0, 0
        for batch in batches:
            ids, counts = _flat(batch.column("ids"), id_type)
            ends, row = np.cumsum(counts), 0
            while row < len(counts):
                before = ends[row] - counts[row]
                # Up to the document with which the block is full.
                stop = min(len(counts), int(np.searchsorted(ends - before, BLOCK_IDS - size)) + 1)
                held.append((batch.column("doc_id").slice(row, stop - row), counts[row:stop], ids[before : ends[stop - 1]].copy()))
                size += ends[stop - 1] - before
                row = stop
                if size >= BLOCK_IDS:
                    yield _coded(held, start, table.value)
                    held, size, start = [], 0, start + size
        if held:
            yield _coded(held, start, table.value)

    order = ["doc_id", F.xxhash64("ids")]
    ordered = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = ordered.mapInArrow(code, _BLOCK.format(docs.schema["doc_id"].dataType.simpleString()))
    blocks.write.parquet(f"{folder}/blocks")


def _coded(held: list[tuple], start: int, table: FrequencyTable) -> pa.RecordBatch:
    doc_ids, counts, ids = zip(*held)
    counts = np.concatenate(counts)
    block = encode(np.concatenate(ids), table)
    whole = pa.array([0, len(counts)], pa.int32())
    row = {
        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
        "start": pa.array([start], pa.int64()),
        "n_ids": pa.array([block.n], pa.int32()),
        "lanes": pa.array([block.lanes], pa.int32()),
        "doc_ids": pa.ListArray.from_arrays(whole, pa.concat_arrays(doc_ids)),
        "counts": pa.ListArray.from_arrays(whole, pa.array(counts.astype(np.int32))),
        "at": pa.array([block.at], pa.list_(pa.int64())),
        "states": pa.array([block.states.tobytes()], pa.binary()),
        "words": pa.array([block.words.tobytes()], pa.binary()),
        "crc32": pa.array([block.checksum], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(row)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, `start` (ids of all documents before it) and `ids`, in four bytes each, lowest byte first."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    table = spark.sparkContext.broadcast(_frequency_table(spark.read.parquet(f"{folder}/frequencies")))
    # One row for each task that wrote the files.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _decoded(batch.slice(row, 1), table.value)

    doc_id = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(read, f"doc_id {doc_id}, start long, ids binary")


def _decoded(row: pa.RecordBatch, table: FrequencyTable) -> pa.RecordBatch:
    value = {name: row.column(name)[0] for name in row.schema.names}
    at = value["at"].values.to_numpy()
    states = np.frombuffer(value["states"].as_py(), "<i8").reshape(len(at), -1)
    block = CodedBlock(value["n_ids"].as_py(), value["lanes"].as_py(), at, states, np.frombuffer(value["words"].as_py(), "<u4"))
    if block.checksum != value["crc32"].as_py():
        raise ValueError(f"damaged block of token ids, first doc_id {value['doc_ids'][0]}")
    ids = decode(block, table).astype("<u4")
    ends = np.append(0, np.cumsum(value["counts"].values.to_numpy(), dtype=np.int64))
    flat = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
    start = pa.array(value["start"].as_py() + ends[:-1])
    return pa.RecordBatch.from_arrays([value["doc_ids"].values, start, flat.cast(pa.binary())], ["doc_id", "start", "ids"])
