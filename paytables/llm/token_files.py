"""Token-id files that readers can open at any document.

A file is a series of independent zstandard frames, one per document, each
holding the document's ids as little-endian unsigned 32-bit integers.  Two
frames that decompressors skip follow: the document ids in order, and the
seek table of the public "zstd seekable format" with the compressed size, the
size and a checksum of every frame.  A reader fetches the two tables from the
end of the file, then only the frames of the documents it wants.

Writing and reading run in tasks, one file each, through pyarrow's file
systems, so the folder may be any shared store pyarrow can reach.  A file is
written under a name of its own attempt and then renamed, so a task that is
run again replaces its file whole.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytables.llm.tokens import encode_documents

SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_TABLE_FRAME = 0x184D2A5E
DOCUMENTS_FRAME = 0x184D2A50
HAS_CHECKSUMS = 0x80
_FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic
_HEADER = struct.Struct("<II")  # magic, size of a skippable frame
_FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1")])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary stream; finish() adds the tables."""

    def __init__(self, stream, level: int = 1):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        packed = self._compressor.compress(ids)
        self._stream.write(packed)
        self._frames.append((len(packed), len(ids), _checksum(ids)))
        self._documents.append((doc_id or 0, doc_id is not None))

    def finish(self) -> None:
        documents = np.array(self._documents, dtype=_DOCUMENT).tobytes()
        frames = np.array(self._frames, dtype=_FRAME).tobytes()
        footer = _FOOTER.pack(len(self._frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._stream.write(_HEADER.pack(DOCUMENTS_FRAME, len(documents)) + documents)
        self._stream.write(_HEADER.pack(SEEK_TABLE_FRAME, len(frames) + len(footer)))
        self._stream.write(frames + footer)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        system, inner = _file_system(path)
        self._file = system.open_input_file(inner)
        end = self._file.size()
        count, descriptor, magic = _FOOTER.unpack(self._at(end - _FOOTER.size, _FOOTER.size))
        if magic != SEEKABLE_MAGIC or descriptor != HAS_CHECKSUMS:
            raise ValueError(f"{path} does not end in a seek table with checksums")
        frames_at = end - _FOOTER.size - count * _FRAME.itemsize
        documents_at = frames_at - _HEADER.size - count * _DOCUMENT.itemsize
        tables = self._at(documents_at, end - _FOOTER.size - documents_at)
        self._documents = np.frombuffer(tables, _DOCUMENT, count)
        self._frames = np.frombuffer(tables, _FRAME, count, frames_at - documents_at)
        self._starts = np.concatenate([[0], np.cumsum(self._frames["packed"], dtype=np.int64)])
        self._decompressor = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def __len__(self) -> int:
        return len(self._frames)

    @property
    def doc_ids(self) -> list[int | None]:
        """The document ids in file order."""
        rows = zip(self._documents["doc_id"].tolist(), self._documents["known"].tolist())
        return [doc_id if known else None for doc_id, known in rows]

    def read(self, position: int) -> bytes:
        """The ids of the document at a position; fails if they are damaged."""
        frame = self._frames[position]
        packed = self._at(int(self._starts[position]), int(frame["packed"]))
        ids = self._decompressor.decompress(packed, max_output_size=int(frame["size"]))
        if len(ids) != frame["size"] or _checksum(ids) != frame["checksum"]:
            raise ValueError(f"document {position} does not match its checksum")
        return ids

    def close(self) -> None:
        self._file.close()


def write_token_files(
    documents: DataFrame, tokenizer_json: str, end_id: int, folder: str
) -> DataFrame:
    """Write all documents in ascending doc_id order; one row per file.

    documents has doc_id and text; other columns are ignored.  A null or
    empty text is the end id alone; a null doc_id sorts first; repeated rows
    are written as often as they occur.  Files are numbered in the order of
    their documents.  The returned list (part, path, documents, tokens) is
    stored beside the files.  An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.tokens.zst"
        system, inner = _file_system(path)
        attempt = f"{inner}.{uuid.uuid4().hex}"
        writer, count, tokens = None, 0, 0
        for batch in batches:
            if batch.num_rows and writer is None:
                system.create_dir(inner.rpartition("/")[0], recursive=True)
                stream = system.open_output_stream(attempt)
                writer = TokenFileWriter(stream)
            encoded = encode_documents(
                tokenizer_json, (t.as_py() for t in batch.column("text")), end_id
            )
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                writer.add(doc_id, ids)
                count, tokens = count + 1, tokens + len(ids) // 4
        if writer is not None:
            writer.finish()
            stream.close()
            system.move(attempt, inner)
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [path], "documents": [count], "tokens": [tokens]}
            )

    files = f"{folder}/files.parquet"
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "part bigint, path string, documents bigint, tokens bigint")
        .write.parquet(files)
    )
    return documents.sparkSession.read.parquet(files)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start, ids.

    start counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, start = TokenFile(row["path"]), row["start"]
                doc_ids = file.doc_ids
                for low in range(0, len(file), 1000):
                    ids = [file.read(i) for i in range(low, min(low + 1000, len(file)))]
                    sizes = np.array([len(x) // 4 for x in ids])
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[low : low + 1000], pa.int64()),
                            pa.array(starts, pa.int64()),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )
                file.close()

    spark: SparkSession = files.sparkSession
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, not per document, so a single task can number them.
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(tasks, "part").mapInArrow(
        read, "doc_id bigint, start bigint, ids binary"
    )
