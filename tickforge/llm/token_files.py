"""Token-id files: Arrow files of equally long sequences, open to random access.

Documents are sorted by id, encoded and laid end to end.  Each file holds this
stream cut into sequences of ``length`` ids, as fixed-size lists with a mask
that is false on the padding after the last id.  Every value lies at a fixed
place, so a reader maps the file and slices sequence n without parsing what
comes before.  A second, small Arrow file beside it says where each document
begins.

Files appear under their final names only when complete, so a lost or repeated
task leaves no partial file.  A null text is an empty document, which still has
its end id; a null id sorts first; rows that share an id are ordered by text.
Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import slices
from tickforge.llm.tokens import checksum, tokenizer_path, worker_tokens
from tickforge.session import scratch_path, ship_package, stage

LENGTH = 2048
BLOCK = 256  # sequences in one record batch
SEQUENCES = ".sequences.arrow"
DOCUMENTS = ".documents.arrow"


def _schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


DOC_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class _Sequences:
    """Cuts a stream of ids into record batches of equally long sequences."""

    def __init__(self, sink, length: int):
        self.length, self.schema = length, _schema(length)
        self.writer, self.rest, self.total = pa.ipc.new_file(sink, self.schema), np.zeros(0, np.uint16), 0

    def _put(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.total += len(ids)
        ids, step = np.concatenate([self.rest, ids]), self.length * BLOCK
        full = len(ids) - len(ids) % step
        for i in range(0, full, step):
            self._put(ids[i:i + step], step)
        self.rest = ids[full:]

    def close(self) -> None:
        if len(self.rest):
            padded = np.zeros(-(-len(self.rest) // self.length) * self.length, np.uint16)
            padded[:len(self.rest)] = self.rest
            self._put(padded, len(self.rest))
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, length: int = LENGTH, tokenizer: str | None = None) -> DataFrame:
    """Encode ``text`` in ascending ``doc_id`` order into files below ``folder``, a shared folder.

    Returns one row per file: ``part``, ``file``, ``n_tokens`` and ``start``, the
    number of ids in all files before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer or tokenizer_path()

    def write(batches):
        part = TaskContext.get().partitionId()
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, draft = f"{base}/part-{part:06d}", f"{base}/.draft-{part:06d}-{uuid.uuid4().hex}"
        tokens, out = worker_tokens(path), None
        for batch in batches:
            for rows in slices(batch):
                if out is None:
                    sinks = [store.open_output_stream(draft + kind) for kind in (SEQUENCES, DOCUMENTS)]
                    out, index = _Sequences(sinks[0], length), pa.ipc.new_file(sinks[1], DOC_SCHEMA)
                ids, n = tokens.encode(rows.column("text"))
                start = out.total + np.cumsum(n) - n
                index.write_batch(pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(start), pa.array(n)],
                                                             schema=DOC_SCHEMA))
                out.add(ids.astype(np.uint16))
        if out is not None:
            out.close()
            index.close()
            for kind, sink in zip((SEQUENCES, DOCUMENTS), sinks):
                sink.close()
                store.move(draft + kind, name + kind)
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_tokens": [out.total]})

    # Ranges are found from ids and text hashes, so rows that share an id still spread over files.
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange(_parts(spark), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))
    files = stage(ordered.mapInArrow(write, "part long, file string, n_tokens long"), "token-files")
    # One row per file: the driver adds up their sizes.
    rows, total, out = sorted(files.collect()), 0, []
    for part, file, n in rows:
        out.append((part, file, n, total))
        total += n
    return spark.createDataFrame(out, "part long, file string, n_tokens long, start long")


def _parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def open_file(store: pafs.FileSystem, path: str) -> pa.ipc.RecordBatchFileReader:
    """Map a local file; read any other as a seekable stream."""
    local = isinstance(store, pafs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def read_ids(reader: pa.ipc.RecordBatchFileReader, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a file, from the record batches that hold them."""
    length = reader.schema.field("ids").type.list_size
    step, found = length * BLOCK, []
    for b in range(start // step, -(-stop // step)):
        ids = reader.get_batch(b).column("ids").flatten().to_numpy()
        found.append(ids[max(0, start - b * step):stop - b * step])
    return np.concatenate(found) if found else np.zeros(0, np.uint16)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """One row per document read back from the files: ``doc_id, start, n_tokens, ids_crc32``."""
    ship_package(files.sparkSession)

    def read(batches):
        store, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, base in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                sequences, index = open_file(store, file + SEQUENCES), open_file(store, file + DOCUMENTS)
                for b in range(index.num_record_batches):
                    rows = index.get_batch(b)
                    start, n = (rows.column(c).to_numpy() for c in ("start", "n_tokens"))
                    ids = read_ids(sequences, int(start[0]), int(start[-1] + n[-1]))
                    at = start - start[0]
                    crc = [checksum(ids[i:j]) for i, j in zip(at, at + n)]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array(start + base), rows.column("n_tokens"), pa.array(crc, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(_parts(files.sparkSession), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; report where each lies, from the files."""
    folder = scratch_path(spark, "tokens")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder)
    return read_documents(files, folder)
