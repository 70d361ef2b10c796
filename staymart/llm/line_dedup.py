"""Removal of lines that many documents share, with levelled runs of line hashes.

A *run* is a table of line hashes with the document that keeps each line, stored
in buckets sorted by hash. Documents arrive in batches. A batch is merged
against the runs: hashes found there are repeats, the others are new and become
a run of their own. Runs of one level are compacted into one run of the next
level when there are ``FAN_IN`` of them, so a batch meets only a few.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.common import LOWER, SPACE, map_rows, read_documents, saved, texts
from staymart.session import join_path, new_work_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
FAN_IN = 3
BATCHES = 4
LINES_PER_BUCKET = 1_000_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z lower-cased; None if it is too short."""
    import xxhash

    line = line.strip(SPACE)
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.translate(LOWER))


class LineRuns:
    """The levelled runs below one new folder, as bucketed tables (key, doc_id)."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.folder = new_work_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", join_path(self.folder, name)).saveAsTable(name))
        return name

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch (key, doc_id) that no run holds yet, each
        with the largest doc_id of the batch that has it."""
        new = batch.groupBy("key").agg(F.max("doc_id").alias("doc_id"))
        for level in self.levels:
            for run in level:
                new = new.join(self.spark.table(run).select("key").hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(new))
        for depth, level in enumerate(self.levels):
            if len(level) >= FAN_IN:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._union(level)))
                level.clear()

    def _union(self, runs: list[str]) -> DataFrame:
        union = self.spark.table(runs[0])
        for run in runs[1:]:
            union = union.unionByName(self.spark.table(run))
        return union

    def all(self) -> DataFrame:
        """(key, doc_id) of every line held; a key occurs once."""
        return self._union([run for level in self.levels for run in level])


def shared_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """(key, doc_id) of the lines found in enough documents, once per document."""
    def make():
        def keys(rows: dict) -> dict:
            found = [list({line_key(line, min_chars) for line in text.encode().split(b"\n")} - {None})
                     for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "keys": found}

        return keys

    with_id = texts(docs).where("doc_id is not null")
    lines = saved(map_rows(with_id, "doc_id long, keys array<binary>", make)
                  .select("doc_id", F.explode("keys").alias("key")), "lines")
    often = lines.groupBy("key").count().where(F.col("count") >= min_documents).select("key")
    found = lines.join(often, "key").distinct()  # rows that share a doc_id are one document
    enough = found.groupBy("key").count().where(F.col("count") >= min_documents).select("key")
    return found.join(enough, "key")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                   batches: int = BATCHES) -> DataFrame:
    """(doc_id, keys): the lines that each document has to drop.

    Batches go from the largest doc_id to the smallest, so the document in which
    the runs first meet a line is the one that keeps it.
    """
    lines = saved(shared_lines(docs, min_chars, min_documents), "shared-lines")
    runs = LineRuns(docs.sparkSession, max(4, math.ceil(lines.count() / LINES_PER_BUCKET)))
    borders = lines.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    edges = [None, *sorted({int(b) for b in borders}, reverse=True), None]
    for above, below in zip(edges[1:], edges):
        batch = lines
        if above is not None:
            batch = batch.where(F.col("doc_id") > above)
        if below is not None:
            batch = batch.where(F.col("doc_id") <= below)
        runs.add(batch)
    keepers = runs.all().select("key", F.col("doc_id").alias("keeper"))
    return (lines.join(keepers, "key").where("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop the lines that at least ``min_documents`` documents share, except in
    the largest doc_id that has them.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; shorter ones than ``min_chars`` always stay. Returns
    doc_id, text (what stays, joined by line feeds), n_lines (before) and
    n_dropped, one row for each input row. A null or empty text is one empty
    line. Rows that share a doc_id count as one document; rows without a
    doc_id keep their lines and do not count.
    """
    def make():
        def clean(rows: dict) -> dict:
            out = {"doc_id": rows["doc_id"], "text": [], "n_lines": [], "n_dropped": []}
            for text, keys in zip(rows["text"], rows["keys"]):
                lines = text.encode().split(b"\n")
                drop = set(keys or ())
                stay = [line for line in lines if line_key(line, min_chars) not in drop] if drop else lines
                out["text"].append(b"\n".join(stay).decode() if drop else text)
                out["n_lines"].append(len(lines))
                out["n_dropped"].append(len(lines) - len(stay))
            return out

        return clean

    drops = repeated_lines(docs, min_chars, min_documents)
    return map_rows(texts(docs).join(drops, "doc_id", "left"), "doc_id long, text string, n_lines long, n_dropped long", make)


def line_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Drop shared lines from all of ``documents``; return counts and a checksum of each cleaned text."""
    clean = drop_repeated_lines(read_documents(spark, root))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
