"""Blocks of rows whose items are numbered, for lookups in tables of any size.

Looking up every word or token of a corpus in another table would shuffle one
row for each of them. A *block* holds some thousand neighbouring rows. It lists
each distinct item once and writes the rows as numbers in that list, so only
the lists are shuffled. A word that is everywhere has one row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

# A block ends with the row that brings it to this many items.
BLOCK_ITEMS = 2_000_000


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte: first all low bytes, and so on."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes())


def unpacked(content: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def in_blocks(df: DataFrame, column: str, most: int = BLOCK_ITEMS) -> DataFrame:
    """Gather rows into blocks by the items of an array column.

    One row per block: block (its number), rows (the other columns of each row),
    sizes (items of each row), codes (the number of each item, see ``unpacked``),
    items and times (how often the block holds each). A null array counts as
    empty. The numbers of blocks depend on how the input is split, so store the
    result before using it more than once.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    others = [name for name in df.columns if name != column]
    schema = StructType([StructField("block", LongType()), StructField("rows", ArrayType(df.select(*others).schema)),
                         StructField("sizes", ArrayType(IntegerType())), StructField("codes", BinaryType()),
                         StructField("items", df.schema[column].dataType), StructField("times", ArrayType(IntegerType()))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = batch[column].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype("i4")
            before = np.cumsum(sizes, dtype="i8") - sizes
            starts = np.unique(before // most, return_index=True)[1].tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                found = part[column].flatten().dictionary_encode()
                codes = found.indices.to_numpy()
                rows = pa.StructArray.from_arrays([part[name] for name in others], fields=list(arrow.field("rows").type.value_type))
                whole = lambda values, name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values).cast(arrow.field(name).type)
                columns = [pa.array([block]), whole(rows, "rows"), whole(pa.array(sizes[start:end]), "sizes"),
                           pa.array([packed(codes)], pa.binary()), whole(found.dictionary, "items"),
                           whole(pa.array(np.bincount(codes, minlength=len(found.dictionary))), "times")]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)
                block += 1
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(gather, schema)


def looked_up(blocks: DataFrame, table: DataFrame) -> DataFrame:
    """Blocks with ``found`` instead of items: for each item its place in the
    list and the columns of its row in ``table``, which has one row per item."""
    values = [name for name in table.columns if name != "item"]
    listed = blocks.select("block", F.posexplode("items").alias("place", "item"))
    found = listed.join(table, "item").groupBy("block").agg(F.collect_list(F.struct("place", *values)).alias("found"))
    return blocks.drop("items", "times").join(found, "block", "left")
