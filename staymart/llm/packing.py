"""Packing of documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. The lengths of the pieces
form a histogram with one count per length, which is all that the placement
needs: going from the longest length to the shortest, pieces join the sequences
that are shortest so far, many at a time. Sequences with the same lengths in
the same order form a *pattern* with a count. Pieces of one length are then
numbered, and the number decides pattern, sequence and place.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.llm.common import map_rows, read_documents, saved, texts
from staymart.llm.tokens import WORD_BPE, encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACES = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def pieces_of(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every document, append ``end_id`` and cut the ids every ``size``.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens. Null and
    empty texts give one piece with the end id alone.
    """
    def make():
        encode, end = encoder(tokenizer).encode, struct.pack("<I", end_id)

        def cut(rows: dict) -> dict:
            out = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            for doc_id, ids in zip(rows["doc_id"], encode(rows["text"])):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    for column, value in zip(out.values(), (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)):
                        column.append(value)
            return out

        return cut

    return map_rows(texts(docs), PIECES, make, rows=2048, remember=True)


def place_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how many sequences follow each, for a histogram of lengths.

    Longest lengths first, each into the sequences that are shortest so far. If
    a piece does not fit there, it fits nowhere and opens a sequence, which is
    then the shortest and takes as many pieces of that length as it can.
    """
    by_filled: dict[int, Counter] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            shortest = min(by_filled, default=size)
            if shortest + length > size:
                fit = size // length
                for pieces, sequences in ((fit, left // fit), (left % fit, 1)):
                    if pieces and sequences:
                        by_filled.setdefault(pieces * length, Counter())[(length,) * pieces] += sequences
                break
            patterns = by_filled[shortest]
            pattern, n = patterns.popitem()
            if not patterns:
                del by_filled[shortest]
            used = min(n, left)
            if n > used:
                by_filled.setdefault(shortest, Counter())[pattern] += n - used
            by_filled.setdefault(shortest + length, Counter())[(*pattern, length)] += used
            left -= used
    return [(pattern, n) for filled in sorted(by_filled) for pattern, n in sorted(by_filled[filled].items())]


def places_of(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each slot of each pattern, the ranks of the pieces that fill it, the
    sequence of the first of them and their offset."""
    places, next_rank, sequence = [], Counter(), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            places.append((length, next_rank[length], next_rank[length] + n - 1, sequence, offset))
            next_rank[length] += n
            offset += length
        sequence += n
    return places


def ranked(pieces: DataFrame, parts: int) -> DataFrame:
    """Number the pieces of each length from 0, without sorting a length in one task.

    Pieces are dealt into ``parts`` by document; numbers within a part follow
    on those of the parts before it.
    """
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "part"])
            .withColumn("rank", F.col("rank") + F.col("base")).drop("part", "base"))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece, with the sequence it lies in and its offset there. Rows
    that share a doc_id, or have none, are packed like any other document. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(pieces_of(docs, tokenizer, end_id, size), "pieces")
    # at most one row for each length up to `size`
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    patterns = place_lengths(counts, size)
    places = spark.createDataFrame(places_of(patterns), PLACES)
    parts = max(8, sum(counts.values()) // 100_000)
    # the slots depend on `size`, not on the number of documents, so they can be sent to every task
    here = (F.col("p.length") == F.col("s.length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    return (ranked(pieces, parts).alias("p").join(F.broadcast(places).alias("s"), here)
            .select("doc_id", "start", "p.length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2,048 tokens."""
    return pack(read_documents(spark, root), tokenizer_file(WORD_BPE))
