"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text into byte ranges. Where ranges of both end together,
the text can be cut into groups that hold the same bytes in either vocabulary,
and the two tokens that end there are *linked*. How often two ids are linked in
the whole corpus tells which token of one vocabulary stands for one of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.llm.blocks import in_blocks, looked_up, unpacked
from staymart.llm.common import arrow_schema, map_rows, read_documents, saved, texts
from staymart.llm.tokens import BYTE_BPE, PIECE_BPE, content, encoder, piece_encoder, tokenizer_file

# Long documents are cut where tokens end together, about every so many tokens,
# and their parts advance side by side like documents.
STRETCH = 1024

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


def first_positions(a_ends: np.ndarray, b_ends: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to start: behind each document and behind some shared ends within long ones."""
    ends = np.union1d(a_ends[STRETCH - 1::STRETCH], doc_ends)
    at_b = np.searchsorted(b_ends, ends)
    shared = b_ends[at_b] == ends
    return np.searchsorted(a_ends, ends[shared]) + 1, at_b[shared] + 1


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the tokens of A and of B that end together.

    ``a_ends`` and ``b_ends`` are the ends of all tokens of a batch, one document
    after another; both reach every value of ``doc_ends``. One vector holds a
    pointer into A and one into B for each document. In every step all of them
    advance at once: the token that ends first, or both if they end together.
    Finished documents leave the vector.
    """
    cut_a, cut_b = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    if not len(doc_ends):
        return cut_a, cut_b
    stop_a, stop_b = first_positions(a_ends, b_ends, doc_ends)
    state = np.array([np.concatenate([[0], stop_a[:-1]]), np.concatenate([[0], stop_b[:-1]]), stop_a])
    while state.shape[1]:
        end_a, end_b = a_ends[state[0]], b_ends[state[1]]
        met = end_a == end_b
        cut_a[state[0][met]] = True
        cut_b[state[1][met]] = True
        state[0] += end_a <= end_b
        state[1] += end_b <= end_a
        going = state[0] < state[2]
        if not going.all():
            state = state[:, going]
    return cut_a, cut_b


def group_text(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, last_b: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
    """All tokens in the order ``a1,a2|b1;a3|b2,b3``, as places in the list of ``written_ids``.

    ``last_b`` are the places of each document's last token of B, ``sizes`` the numbers of ids.
    """
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    b_before, a_until = np.concatenate([[0], np.flatnonzero(cut_b) + 1]), np.flatnonzero(cut_a) + 1
    mark_b = cut_b.astype("i8")
    mark_b[last_b] = 2
    merged = np.empty(len(a) + len(b), "i4")
    merged[np.arange(len(a)) + b_before[group_a]] = a + sizes[0] * cut_a
    merged[np.arange(len(b)) + a_until[group_b]] = 2 * sizes[0] + b + sizes[1] * mark_b
    return merged


def written_ids(sizes: tuple[int, int]) -> pa.Array:
    """Every id of A before a comma and before a bar, then every id of B before a comma, before a semicolon and alone."""
    return pa.array([f"{i}{mark}".encode() for size, marks in zip(sizes, (",|", (",", ";", ""))) for mark in marks for i in range(size)],
                    pa.large_binary())


def joined(table: pa.Array, places: np.ndarray, stops: np.ndarray) -> list[bytes]:
    """The values at some places of a table, joined up to each of the stops."""
    data, ends = content(table.take(pa.array(places)))
    at, whole = ends[np.concatenate([[0], stops])].tolist(), memoryview(data)
    return [bytes(whole[start:end]) for start, end in zip(at, at[1:])]


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every whole text in two vocabularies.

    A encodes a space and the text; B adds that space itself. One row per
    document: n_a, n_b, n_groups, groups (ids as ``a1,a2|b1;a3|b2,b3``) and links
    (A's id times 2**32, plus B's id). Null and empty texts, and those that one
    of the vocabularies cannot write back byte for byte, have no tokens.
    """
    def make():
        first, second = encoder(a_file, plain=True), piece_encoder(b_file)
        a_bytes, b_bytes = first.token_bytes(), second.token_bytes()
        a_size, b_size = np.array([len(x) for x in a_bytes]), np.array([len(x) for x in b_bytes])
        sizes = len(a_bytes), len(b_bytes)
        written = written_ids(sizes)
        a_table, b_table = (pa.array(table, pa.large_binary()) for table in (a_bytes, b_bytes))

        def of(encoded: list[bytes], table: pa.Array, texts: list[bytes]) -> list[np.ndarray | None]:
            """Ids of the texts that they stand for byte by byte."""
            ids = [np.frombuffer(x, "<u4") for x in encoded]
            found = joined(table, np.concatenate(ids), np.cumsum([len(x) for x in ids]))
            return [x if bytes_of == text else None for x, bytes_of, text in zip(ids, found, texts)]

        def aligned(rows: dict) -> dict:
            spaced = [" " + text if text else "" for text in rows["text"]]
            raw = [text.encode() for text in spaced]
            pairs = list(zip(of(first.encode(spaced), a_table, raw), of(second.encode(spaced), b_table, raw)))
            none = np.array([], "<u4")
            pairs = [(none, none) if a is None or b is None else (a, b) for a, b in pairs]
            a, b = (np.concatenate(side).astype("i8") for side in zip(*pairs))
            a_ends, b_ends = np.cumsum(a_size[a]), np.cumsum(b_size[b])
            a_stop, b_stop = (np.cumsum([len(x) for x in side]) for side in zip(*pairs))
            held = np.flatnonzero(np.diff(a_stop, prepend=0))
            cut_a, cut_b = shared_ends(a_ends, b_ends, a_ends[a_stop[held] - 1])
            merged = group_text(a, b, cut_a, cut_b, b_stop[held] - 1, sizes)
            groups = joined(written, merged, a_stop + b_stop)
            links = (a[cut_a] << 32) | b[cut_b]
            n_links = np.concatenate([[0], np.cumsum(cut_a)])
            out = {name: [] for name in ("n_a", "n_b", "n_groups", "groups", "links")}
            last_a = last_b = 0
            for text, end_a, end_b in zip(groups, a_stop.tolist(), b_stop.tolist()):
                linked = links[n_links[last_a]:n_links[end_a]]
                for column, value in zip(out.values(), (end_a - last_a, end_b - last_b, len(linked), text.decode(), linked)):
                    column.append(value)
                last_a, last_b = end_a, end_b
            return {"doc_id": rows["doc_id"], **out}

        return aligned

    return map_rows(texts(docs), ALIGNED, make, rows=128)


def link_counts(blocks: DataFrame) -> DataFrame:
    """For each linked pair of ids (item): how many links of the corpus hold it (n),
    and whether no other pair with the same id of B is held by more (best)."""
    pairs = blocks.select(F.explode(F.arrays_zip("items", "times")).alias("pair"))
    counts = pairs.groupBy(F.col("pair.items").alias("item")).agg(F.sum("pair.times").alias("n"))
    # at most one row for each id of A
    highest = F.max("n").over(Window.partitionBy(F.col("item").bitwiseAND(F.lit(0xFFFFFFFF))))
    return counts.select("item", "n", (F.col("n") == highest).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Judge each document's links by the counts of the whole corpus.

    Replaces links by n_links, n_best (links whose pair is the most frequent one
    for its id of B, ties included) and count_sum (the counts of all links added up).
    """
    others = aligned.drop("links").columns
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    ddl += ", n_links long, n_best long, count_sum long"
    schema = arrow_schema(ddl)
    blocks = saved(in_blocks(aligned, "links", most=500_000), "link-blocks")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, sizes = batch["rows"][k].values, batch["sizes"][k].values.to_numpy()
                links, found = unpacked(batch["codes"][k].as_py()), batch["found"][k].values
                n, best = np.zeros((2, 0 if found is None else len(found)), "i8")
                if found is not None:
                    place = found.field("place").to_numpy()
                    n[place], best[place] = found.field("n").to_numpy(), found.field("best").to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                summed = [np.concatenate([[0], np.cumsum(values[links])]) for values in (best, n)]
                columns = [*(rows.field(name) for name in others), pa.array(sizes.astype("i8")),
                           *(pa.array(total[ends] - total[ends - sizes]) for total in summed)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return looked_up(blocks, link_counts(blocks)).mapInArrow(judge, ddl)


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary over all of ``documents``."""
    aligned = align(read_documents(spark, root), tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
