"""Byte-level BPE for whole corpora: each distinct word is encoded once.

A split pattern cuts texts into words, and byte pairs are merged within a word
only. The distinct words of all documents are therefore gathered in one
shuffle, encoded once each, and their ids joined back to every place where the
word stands. Decoding joins the table of token bytes.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.blocks import packed, unpacked
from staymart.llm.common import arrow_schema, read_documents, saved_in_buckets, texts
from staymart.llm.tokens import BYTE_RANKS, tokenizer_file

# How this vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS = "doc_id long, vocabulary string, ids array<int>"

# Words of a block, and groups by hash into which the distinct words of a corpus are dealt.
BLOCK_WORDS = 4_000_000
BUCKETS = 1024
# Spark's own limit for the buckets of a table.
MOST_PARTS = 100_000
# Closes the ids of a word; no vocabulary has this id.
WORD_END = 2**32 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: on each line base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def bucket_of(word: bytes, buckets: int) -> int:
    return zlib.crc32(word) % buckets


def word_blocks(docs: DataFrame, pattern: str, buckets: int, most: int = BLOCK_WORDS) -> DataFrame:
    """Cut texts into words and number the distinct ones of some thousand neighbouring documents.

    One row per block: block (its number), doc_ids, sizes (words of each
    document), codes (the number of each word in the order of the texts),
    places (the bucket of each distinct word, by its number) and lists (the
    distinct words of each bucket). A block ends with the document that brings
    it to ``most`` words. Block numbers depend on how the input is split, so
    store the result before using it more than once.
    """
    schema = "block long, doc_ids array<long>, sizes array<int>, codes binary, places binary, lists array<binary>"
    form = arrow_schema(schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find = regex.compile(pattern).findall
        block = TaskContext.get().partitionId() << 32
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        doc_ids, codes, held = [], [], 0

        def finished() -> pa.RecordBatch:
            words = [word.encode() for word in numbers]
            places = np.fromiter((bucket_of(word, buckets) for word in words), "i4", len(words))
            lists = [[] for _ in range(buckets)]
            for word, place in zip(words, places.tolist()):
                lists[place].append(word)
            row = {"block": block, "doc_ids": doc_ids, "sizes": [len(c) for c in codes], "codes": packed(np.concatenate(codes)),
                   "places": packed(places), "lists": [joined(words) for words in lists]}
            return pa.RecordBatch.from_pylist([row], form)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = find(text.as_py())
                doc_ids.append(doc_id.as_py())
                codes.append(np.fromiter(map(numbers.__getitem__, words), "u4", len(words)))
                held += len(words)
                if held >= most:
                    yield finished()
                    block += 1
                    numbers.clear()
                    doc_ids, codes, held = [], [], 0
        if doc_ids:
            yield finished()

    return texts(docs).mapInArrow(number, schema)


def joined(words: list[bytes]) -> bytes:
    """Words as one compressed value, each closed by a byte that UTF-8 never uses."""
    import zstandard

    return zstandard.ZstdCompressor(level=3).compress(b"".join(word + b"\xff" for word in words))


def separated(content: bytes) -> list[bytes]:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(content).split(b"\xff")[:-1]


def encode_lists(blocks: DataFrame, ranks: str) -> DataFrame:
    """(block, bucket, ids): the ids of each listed word, closed by ``WORD_END``.

    One shuffle brings the lists of a bucket from all blocks together, so each
    distinct word of the corpus is encoded once. A task holds the words of one
    bucket at a time.
    """
    schema = "block long, bucket int, ids binary"
    form = arrow_schema(schema)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        # a word is merged as it is, so this pattern takes all of it
        encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks), special_tokens={})
        known, current = {}, None
        for batch in batches:
            ids = []
            for bucket, words in zip(batch["bucket"].to_pylist(), batch["words"]):
                if bucket != current:
                    known, current = {}, bucket
                found = array("I")
                for word in separated(words.as_py()):
                    if word not in known:
                        known[word] = array("I", [*encoding.encode_ordinary(word.decode()), WORD_END])
                    found += known[word]
                ids.append(packed(np.frombuffer(found, "u4")))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["bucket"], pa.array(ids, pa.binary())], schema=form)

    listed = blocks.select("block", F.posexplode("lists").alias("bucket", "words"))
    return listed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode_words, schema)


def encode(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, vocabulary, ids) of every whole text, without special tokens.

    Null and empty texts have no ids. Rows that share a doc_id, or have none,
    are encoded like any other; an empty table gives no rows. The distinct words
    of one of the ``buckets`` have to fit in a task's memory.
    """
    schema = arrow_schema(TOKENS)
    numbered = word_blocks(docs, pattern, buckets)
    parts = min(max(numbered.rdd.getNumPartitions(), 1), MOST_PARTS)
    blocks = saved_in_buckets(numbered, "word-blocks", "block", parts)

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                # buckets in order, and in each of them words by rising number
                lists = sorted(row["found"], key=lambda found: found["bucket"])
                flat = np.concatenate([unpacked(found["ids"]) for found in lists])
                closed = np.flatnonzero(flat == WORD_END)
                order = np.argsort(unpacked(row["places"]), kind="stable")
                first, length = np.zeros(len(order), "i8"), np.zeros(len(order), "i8")
                first[order] = np.concatenate([[0], closed[:-1] + 1])[:len(order)]
                length[order] = closed - first[order]
                words, ends = unpacked(row["codes"]), np.concatenate([[0], np.cumsum(row["sizes"])])
                for at in range(0, len(row["sizes"]), 256):
                    sizes, part = row["sizes"][at:at + 256], words[ends[at]:ends[min(at + 256, len(row["sizes"]))]]
                    # ids of the words in the order of the texts
                    taken = length[part]
                    after = np.concatenate([[0], np.cumsum(taken)])
                    ids = flat[np.repeat(first[part] - after[:-1], taken) + np.arange(after[-1])]
                    offsets = after[np.concatenate([[0], np.cumsum(sizes)])]
                    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype("i4")))
                    doc_ids = pa.array(row["doc_ids"][at:at + 256], pa.int64())
                    columns = [doc_ids, pa.array([ranks] * len(doc_ids)), listed.cast(schema.field("ids").type)]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    found = encode_lists(blocks, ranks).repartition(parts, "block").groupBy("block").agg(F.collect_list(F.struct("bucket", "ids")).alias("found"))
    return blocks.drop("lists").join(found, "block").mapInArrow(reassemble, TOKENS)


def token_bytes(spark: SparkSession, ranks: str) -> DataFrame:
    """One row per vocabulary: its file and the bytes of each token in hexadecimal, by id."""
    known = {rank: token.hex() for token, rank in read_ranks(ranks).items()}
    return spark.createDataFrame([(ranks, [known.get(i) for i in range(max(known) + 1)])], "vocabulary string, token_hex array<string>")


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """Add the column ``content``: the bytes that the ids stand for.

    They need not be valid text if ids were cut or changed. An id that the
    vocabulary lacks, or one of another vocabulary, is an error.
    """
    # as large as the vocabulary, whatever the number of documents
    table = F.broadcast(token_bytes(tokens.sparkSession, ranks))
    written = F.array_join(F.transform("ids", lambda i: F.coalesce(F.get("token_hex", i), F.raise_error(F.lit("unknown token id")))), "")
    return tokens.join(table, "vocabulary", "left").withColumn("content", F.unhex(written)).drop("token_hex")


def round_trip_digest(spark: SparkSession, root: str) -> DataFrame:
    """Encode all of ``documents``, decode the ids again, and return checksums of both."""
    ranks = tokenizer_file(BYTE_RANKS)
    both = decode(encode(read_documents(spark, root), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("content", 256).alias("decoded_sha256"))
