"""Token ids of a corpus in Arrow files of equal-length sequences.

Each file is an Arrow IPC file whose record batches have two columns of
fixed-size lists: ``ids`` and ``mask`` (false where the last sequence is
padded).  Sequence ``i`` of a file lies at a known place in a known batch, so a
reader that maps the file into memory gets at any sequence without parsing or
copying.  An index table tells where each document's ids are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triadic.llm.common import id_of, public_id, text_of
from triadic.llm.token_ids import encoder
from triadic.session import fresh_work_dir, shuffle_width, stored

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
# Ids that are handed to Spark together when documents are read back.
SLICE_IDS = 4_000_000


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in full batches."""

    def __init__(self, uri: str, length: int, dtype: str = "uint16") -> None:
        where, path = fs.FileSystem.from_uri(uri)
        where.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.length, self.dtype = length, np.dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = where.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        if self.n_waiting >= BATCH_SEQUENCES * self.length:
            self._write(BATCH_SEQUENCES * self.length)

    def _write(self, step: int) -> None:
        """Writes all whole batches of ``step`` ids; the rest keeps waiting."""
        ids = np.concatenate(self.waiting)
        full = len(ids) // step * step
        for at in range(0, full, step):
            self._batch(ids[at:at + step], step)
        self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def _batch(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (ids, np.arange(len(ids)) < real)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to the ids of one file."""

    def __init__(self, uri: str) -> None:
        where, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(where, fs.LocalFileSystem) else where.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, counted over all its sequences."""
        step, parts = BATCH_SEQUENCES * self.length, []
        for batch in range(start // step, -(-stop // step)):
            values = self.file.get_batch(batch).column("ids").flatten().to_numpy()
            parts.append(values[max(start - batch * step, 0):stop - batch * step])
        return np.concatenate(parts) if parts else np.empty(0, "uint16")


def id_type(largest: int) -> str:
    """The smallest unsigned type that holds all ids up to ``largest``."""
    return np.min_scalar_type(max(largest, 256)).name


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Writes the ids of all documents in ascending ``doc_id`` order and returns their index.

    ``tokenizer`` names a file sent by ``send_tokenizer``; every document ends
    with ``end_id``, so an empty or null text has one id.  The index has one
    row per input row: ``doc_id, start`` (ids of all documents before it),
    ``n_tokens, file, file_start``.  Rows of equal id follow each other in
    order of their texts.

    Every task writes one file for its range of ids under a name of its own
    and reports it in its rows of the index.  A task that is run again writes
    another file; the index only knows files of tasks that succeeded.
    """
    folder = fresh_work_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, out, at = TaskContext.get().partitionId(), None, 0
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        dtype = id_type(max(end_id, *words.tokenizer.get_vocab(with_added_tokens=True).values()))
        for rows in batches:
            lengths = []
            for text in rows["text"]:
                out = out or SequenceWriter(uri, length, dtype)
                ids = np.frombuffer(words.encode(text) + end, "<u4")
                out.add(ids)
                lengths.append(len(ids))
            ends = at + np.cumsum(lengths, dtype="int64")
            yield pd.DataFrame({"doc": rows["doc"], "part": part, "file": uri, "file_start": ends - lengths, "n_tokens": lengths})
            at = int(ends[-1]) if lengths else at
        if out:
            out.close()

    ordered = docs.select(id_of().alias("doc"), text_of().alias("text")).repartitionByRange("doc").sortWithinPartitions("doc", "text")
    index = stored(ordered.mapInPandas(write, "doc long, part int, file string, file_start long, n_tokens long"), "token-index")
    # One row per file: where it starts in the whole corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return index.join(files, "part").select(
        public_id("doc").alias("doc_id"), (F.col("first") + F.col("file_start")).alias("start"), "n_tokens", "file", "file_start")


def read_token_files(index: DataFrame) -> DataFrame:
    """The documents of an index with their ids read from the files.

    Adds ``ids``: little-endian unsigned 32-bit integers, as binary.  Files are
    read a slice at a time, and a large one by several tasks.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for rows in batches:
            part = (rows["n_tokens"].cumsum() - 1) // SLICE_IDS
            for _, some in rows.groupby([part, "file"], sort=False):
                if some["file"].iloc[0] != name:
                    name = some["file"].iloc[0]
                    file = SequenceFile(name)
                spans = zip(some["file_start"], some["n_tokens"])
                yield some.assign(ids=[file.ids(start, start + n).astype("<u4").tobytes() for start, n in spans])

    schema = "doc_id long, start long, n_tokens long, file string, file_start long, ids binary"
    # Missing ids travel as a number: pandas would turn a column with nulls into floating point.
    placed = index.withColumn("doc_id", id_of()).repartitionByRange(shuffle_width(index.sparkSession), "file", "file_start").sortWithinPartitions("file", "file_start")
    return placed.mapInPandas(read, schema).withColumn("doc_id", public_id("doc_id"))
