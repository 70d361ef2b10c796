"""Token files: the ids of whole documents in seekable, checksummed files.

A file holds, in order:

1. Zstandard frames, each compressed on its own, with the ids of the documents
   one after another (unsigned 16-bit little-endian integers, or 32-bit where
   the vocabulary needs them). A frame holds ``FRAME_BYTES`` of ids; a long
   document continues in the next frame.
2. A skippable frame with the document index: the width of an id, the number of
   documents, their ids (int64) and their numbers of tokens (int64).
3. The seek table of the public Zstandard seekable format: for each frame its
   compressed size, its size and the low half of the XXH64 of its content.

A reader takes the two tables from the end of the file and decompresses only
the frames that hold the documents it wants. Files lie in ascending ``doc_id``
order. Only files named in the list that the writer returns belong to the data
set, so that files of failed or repeated tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.llm.common import arrow_schema, read_documents, saved, texts
from staymart.llm.tokens import BYTE_BPE, encoder, tokenizer_file
from staymart.session import join_path, new_work_dir

FRAME_BYTES = 1 << 20
SKIPPABLE_INDEX = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = np.iinfo("i8").min  # stands for a null doc_id

FILES = "file string, first_doc_id long, n_docs long, n_tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def file_system(uri: str):
    """(file system, path) for a path or URI, also from Python workers."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if "://" not in uri else fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes one file; ``add`` takes ids as unsigned 32-bit bytes."""

    def __init__(self, out, width: int):
        import zstandard

        self.out, self.width = out, width
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.pending = bytearray()
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.pending += np.frombuffer(ids, "<u4").astype(f"<u{self.width}").tobytes()
        while len(self.pending) >= FRAME_BYTES:
            self._frame(bytes(self.pending[:FRAME_BYTES]))
            del self.pending[:FRAME_BYTES]

    def _frame(self, content: bytes) -> None:
        import xxhash

        packed = self.compress(content)
        self.out.write(packed)
        self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.pending:
            self._frame(bytes(self.pending))
        index = struct.pack("<BQ", self.width, len(self.docs)) + np.array(self.docs, "<i8").reshape(-1, 2).T.tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_INDEX, len(index)) + index)
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table)) + table)
        self.out.close()


class TokenFileReader:
    """Reads documents of one file, decompressing only their frames."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file with checksums")
        table = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(-1, 3).astype("i8")
        self.checksums = table[:, 2]
        self.packed_ends = np.concatenate([[0], np.cumsum(table[:, 0])])
        self.ends = np.concatenate([[0], np.cumsum(table[:, 1])])
        at = int(self.packed_ends[-1])
        magic, length = struct.unpack("<II", self._at(at, 8))
        if magic != SKIPPABLE_INDEX:
            raise ValueError("the document index is missing")
        index = self._at(at + 8, length)
        self.width, n_docs = struct.unpack_from("<BQ", index)
        self.doc_ids, self.lengths = np.frombuffer(index, "<i8", offset=9).reshape(2, n_docs)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.held: tuple[int, bytes] = (-1, b"")
        self.frames_read = 0

    def _at(self, offset: int, n: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(n)

    def _frame(self, k: int) -> bytes:
        import xxhash
        import zstandard

        if self.held[0] != k:
            at, end = int(self.packed_ends[k]), int(self.packed_ends[k + 1])
            content = zstandard.ZstdDecompressor().decompress(self._at(at, end - at))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[k]:
                raise ValueError(f"frame {k} is damaged")
            self.held = (k, content)
            self.frames_read += 1
        return self.held[1]

    def ids(self, position: int) -> bytes:
        """Ids of the document at a position in the file, as unsigned 32-bit bytes."""
        at = int(self.starts[position]) * self.width
        end = at + int(self.lengths[position]) * self.width
        parts = []
        k = int(np.searchsorted(self.ends, at, "right")) - 1
        while at < end:
            frame, begin = self._frame(k), int(self.ends[k])
            parts.append(frame[at - begin:end - begin])
            at, k = int(self.ends[k + 1]), k + 1
        return np.frombuffer(b"".join(parts), f"<u{self.width}").astype("<u4").tobytes()

    def positions(self, doc_ids: Iterable[int]) -> list[int]:
        return np.flatnonzero(np.isin(self.doc_ids, list(doc_ids))).tolist()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every document, append ``end_id`` and write token files.

    Returns the list of files (file, first_doc_id, n_docs, n_tokens). Null and
    empty texts have the end id alone. Rows that share a doc_id are written one
    after another, by text; rows without one come first. An empty table gives
    an empty list.
    """
    schema = arrow_schema(FILES)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        end = struct.pack("<I", end_id)
        writer, path = None, join_path(folder, f"tokens-{uuid.uuid4().hex}.zst")
        for batch in batches:
            if writer is None and batch.num_rows:
                files, local = file_system(path)
                files.create_dir(local.rpartition("/")[0], recursive=True)
                writer = TokenFileWriter(files.open_output_stream(local, compression=None), width)
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode.encode(part["text"].to_pylist())):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            first = writer.docs[0][0]
            row = [path, None if first == NO_ID else first, len(writer.docs), sum(n for _, n in writer.docs)]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, FILES), "token-file-list")


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it, over all files; ``ids``
    are unsigned 32-bit little-endian integers. With ``doc_ids``, only these
    documents are decompressed.
    """
    schema = arrow_schema(TOKENS)
    earlier = Window.orderBy(F.col("first_doc_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file, so this window stays small
    listed = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["file"].to_pylist(), batch["base"].to_pylist()):
                source, local = file_system(path)
                reader = TokenFileReader(source.open_input_file(local))
                wanted = range(len(reader.doc_ids)) if doc_ids is None else reader.positions(doc_ids)
                for at in range(0, len(wanted), 256):
                    some = list(wanted[at:at + 256])
                    found = [reader.doc_ids[some], base + reader.starts[some], reader.lengths[some]]
                    columns = [pa.array(found[0], mask=found[0] == NO_ID), pa.array(found[1]), pa.array(found[2]),
                               pa.array([reader.ids(i) for i in some], schema.field("ids").type)]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return listed.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, TOKENS)


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of ``documents``, read them back, and return each
    document's place, length and checksum."""
    files = write_token_files(read_documents(spark, root), new_work_dir(spark, "token-files"), tokenizer_file(BYTE_BPE))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
