"""Benchmark passages in training documents, also in changed wording.

1. Benchmark items become vectors of their words, weighted by how few documents hold
   a word. Long items are cut into overlapping parts. A randomised singular value
   decomposition finds latent directions; its products with the matrix are sums over
   Spark tasks. A latent space serves no more parts than it has directions, so it
   keeps them whole.
2. Every document is cut into overlapping passages. Each is projected into the
   latent spaces, where its product with a part is the share of the part's weight
   that the passage holds. Other words around a copy do not lower it.
3. A candidate counts as a leak if the longest common subsequence of words holds
   nearly the whole item, or half of it together with the item's answer.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.common import map_rows, read_documents, saved, texts
from staymart.session import table_path

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
PASSAGE = 64
RANK = 256
EXTRA = 10
POWER_STEPS = 2
# Parts of items whose vectors are sent to every task at once; larger benchmarks take several passes.
PARTS_AT_ONCE = 2_000
# Passages projected at once, which bounds a task's memory.
PASSAGES_AT_ONCE = 1_000
# Passages with this share of a part's weight are compared word by word.
HELD = 0.3
SURE, LIKELY = 0.8, 0.5
ANSWER_WORDS = 6
# Blocks of sums below half a megabyte: the driver's JVM gives larger arrays regions of their own and grows for them.
TERMS_IN_BLOCK = 200


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.lower().encode())


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """In how many texts each word of a vocabulary occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        known = sent.value

        def count(rows: dict) -> dict:
            found = Counter(w for text in rows["text"] for w in known.intersection(words_of(text)))
            return {"word": list(found), "n": list(found.values())}

        return count

    counts = map_rows(docs, "word binary, n long", make, rows=5_000).groupBy("word").agg(F.sum("n").alias("n"))
    found = Counter({bytes(row.word): row.n for row in counts.collect()})
    sent.destroy()
    return found


def parts_of(words: list[bytes]) -> list[tuple[int, list[bytes]]]:
    """Overlapping parts of an item, each with the number of its first word; what fits a passage is one part."""
    half = PASSAGE // 2
    return [(at, words[at:at + PASSAGE]) for at in range(0, max(1, len(words) - half), half)]


def gram_product(vectors: DataFrame, n_terms: int, right: np.ndarray) -> np.ndarray:
    """AᵀA times a narrow matrix, for the sparse rows of A: each task sums its own
    rows, and blocks of terms are added up across tasks."""
    sent = vectors.sparkSession.sparkContext.broadcast(right)

    def partial(batches):
        total = np.zeros((n_terms, right_columns))
        for batch in batches:
            for at, values in zip(batch["at"], batch["values"]):
                at, values = np.asarray(at, "i8"), np.asarray(values)
                total[at] += np.outer(values, values @ sent.value[at])
        yield pd.DataFrame([(k, total[k:k + TERMS_IN_BLOCK].tobytes()) for k in range(0, n_terms, TERMS_IN_BLOCK)],
                           columns=["block", "total"])

    def add(blocks: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b) for b in blocks["total"])
        return pd.DataFrame({"block": [blocks["block"].iloc[0]], "total": [total.tobytes()]})

    right_columns = right.shape[1]
    schema = "block long, total binary"
    sums = vectors.mapInPandas(partial, schema).repartition(-(-n_terms // TERMS_IN_BLOCK), "block").groupBy("block").applyInPandas(add, schema)
    blocks = sums.collect()
    sent.destroy()
    return np.concatenate([np.frombuffer(row.total).reshape(-1, right_columns) for row in sorted(blocks, key=lambda row: row.block)])


def latent_directions(vectors: DataFrame, n_terms: int, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of the rows, as columns."""
    width = min(n_terms, rank + EXTRA)
    basis = np.random.default_rng(5).standard_normal((n_terms, width))
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(gram_product(vectors, n_terms, basis))[0]
    squares, turns = np.linalg.eigh(basis.T @ gram_product(vectors, n_terms, basis))
    strong = np.argsort(squares)[::-1][:rank]
    strong = strong[squares[strong] > 1e-9 * max(squares.max(), 1e-300)]
    return basis @ turns[:, strong]


def common_subsequence(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in passage:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def close_subsequence(item: list[bytes], passage: list[bytes]) -> int:
    """The longest common subsequence within any stretch of three times the item's
    length: everyday words far apart are no copy."""
    n, longest = len(item), common_subsequence(item, passage)
    if len(passage) <= 3 * n or longest < LIKELY * n:
        return longest
    return max(common_subsequence(item, passage[at:at + 3 * n]) for at in range(0, len(passage) - 2 * n, n))


def latent_space(spark: SparkSession, parts: list[list[bytes]], columns: dict[bytes, int],
                 weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For up to RANK parts: the columns of their words, the latent coordinates of
    these words and of the parts, and the lengths of the parts' vectors."""
    held = [np.unique([columns[w] for w in words]) for words in parts]
    own = np.unique(np.concatenate(held))
    roots, held = np.sqrt(weights[own]), [np.searchsorted(own, at) for at in held]
    lengths = np.array([np.linalg.norm(roots[at]) for at in held])
    vectors = [(at.tolist(), (roots[at] / length).tolist()) for at, length in zip(held, lengths)]
    directions = latent_directions(spark.createDataFrame(vectors, "at array<long>, values array<double>"), len(own))
    coordinates = directions * roots[:, None]
    latent = np.array([coordinates[at].sum(axis=0) for at in held]) / lengths[:, None] ** 2
    return own, coordinates.astype("f4"), latent.astype("f4"), lengths


def passages_like(docs: DataFrame, sent: Broadcast) -> DataFrame:
    """(doc_id, item, cosine, passage) for passages near a part of an item.

    ``sent`` has the parts (item, the item's length and the part's first word),
    the column and weight of each word, and the latent spaces. A passage comes
    with the words around it, as many as the whole item may take.
    """
    half = PASSAGE // 2

    def make():
        parts, columns, weights, spaces = sent.value
        lookups = []
        for own, *_ in spaces:
            lookups.append(np.full(len(weights), -1))
            lookups[-1][own] = np.arange(len(own))

        def near(passage: np.ndarray, term: np.ndarray):
            """(passage, part, cosine) of the candidates among some passages."""
            for k, (lookup, (_, coordinates, latent, lengths)) in enumerate(zip(lookups, spaces)):
                at = lookup[term]
                numbers, at = passage[at >= 0], at[at >= 0]
                starts = np.flatnonzero(np.diff(numbers, prepend=-1))
                if len(starts):
                    shares = np.add.reduceat(coordinates[at], starts, axis=0) @ latent.T
                    norms = np.sqrt(np.add.reduceat(weights[spaces[k][0][at]], starts))
                    for p, part in zip(*np.nonzero(shares >= HELD)):
                        yield int(numbers[starts[p]]), k * RANK + int(part), float(shares[p, part] * lengths[part] / norms[p])

        def search(rows: dict) -> dict:
            split = [words_of(text) for text in rows["text"]]
            places, terms, first, n = [], [], [], 0
            for words in split:  # passage k of a text holds its halves k and k + 1
                at = np.fromiter((columns.get(w, -1) for w in words), "i8", len(words))
                held = np.flatnonzero(at >= 0)
                places.append(n + 1 + held // half)
                terms.append(at[held])
                first.append(n)
                n += len(words) // half + 2
            places, terms = np.concatenate(places), np.concatenate(terms)
            keys = np.unique(np.concatenate([places, places - 1]) * len(weights) + np.tile(terms, 2))
            passage, term = np.divmod(keys, len(weights))
            edges = [*np.flatnonzero(np.diff(passage, prepend=-1))[::PASSAGES_AT_ONCE], len(passage)]
            best: dict[tuple[int, int, int], float] = {}
            for begin, end in zip(edges, edges[1:]):
                for number, part, cosine in near(passage[begin:end], term[begin:end]):
                    doc = int(np.searchsorted(first, number, "right")) - 1
                    item, _, offset = parts[part]
                    place = doc, item, (number - first[doc] - 1) * half - offset
                    best[place] = max(cosine, best.get(place, 0.0))
            out = {"doc_id": [], "item": [], "cosine": [], "passage": []}
            for (doc, item, begin), cosine in best.items():
                length = item_lengths[item]
                around = max(half, length // 2)
                out["doc_id"].append(rows["doc_id"][doc])
                out["item"].append(item)
                out["cosine"].append(cosine)
                out["passage"].append(b" ".join(split[doc][max(0, begin - around):max(0, begin + max(PASSAGE, length) + around)]))
            return out

        item_lengths = {item: length for item, length, _ in parts}
        return search

    return map_rows(docs, "doc_id long, item long, cosine double, passage binary", make, rows=64)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, cosine, overlap.

    ``benchmark`` has item_id, text and perhaps answer; without it, an item's
    last words stand for the answer. ``overlap`` is the share of the item's words
    that the passage has in the same order. One row for each pair of document
    and item, of their best passage. Null and empty texts and items match
    nothing; rows that share a doc_id, or have none, count as one document.
    """
    docs, spark = texts(docs), docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.where("text is not null").select("item_id", "text", answer.cast("string").alias("answer"))
    schema = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, cosine double, overlap double"
    n_docs, leaks, block, n_parts = docs.count(), spark.createDataFrame([], schema), [], 0
    sent: list[Broadcast] = []  # in use until the result is saved

    def search(block: list) -> DataFrame:
        vocabulary = sorted({w for _, words, _ in block for w in words})
        seen = document_frequencies(docs, set(vocabulary))
        columns = {w: k for k, w in enumerate(vocabulary)}
        weights = np.log((n_docs + 1) / (np.array([seen[w] for w in vocabulary]) + 1)) + 1
        parts = [(item, len(words), *part) for item, (_, words, _) in enumerate(block) for part in parts_of(words)]
        spaces = [latent_space(spark, [part[3] for part in parts[k:k + RANK]], columns, weights) for k in range(0, len(parts), RANK)]
        sent.append(spark.sparkContext.broadcast(([part[:3] for part in parts], columns, weights, spaces)))
        near = passages_like(docs, sent[-1])
        sent.append(spark.sparkContext.broadcast(block))
        return checked(near, sent[-1], schema)

    for row in rows.toLocalIterator():
        words = words_of(row.text)
        if words:
            closing = words_of(row.answer) if row.answer else words[-ANSWER_WORDS:]
            block.append((row.item_id, words, b" ".join(closing)))
            n_parts += len(parts_of(words))
        if n_parts >= PARTS_AT_ONCE:
            leaks, block, n_parts = leaks.unionByName(search(block)), [], 0
    leaks = leaks.unionByName(search(block)) if block else leaks
    best = F.max(F.struct("overlap", "cosine")).alias("best")
    found = saved(leaks.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.cosine", "best.overlap"), "leaks")
    for value in sent:
        value.destroy()
    return found


def checked(near: DataFrame, sent: Broadcast, schema: str) -> DataFrame:
    """The candidates whose words agree in order; ``sent`` has the items."""

    def make():
        def check(rows: dict) -> dict:
            out = {"doc_id": [], "item_id": [], "cosine": [], "overlap": []}
            for doc_id, item, cosine, passage in zip(*rows.values()):
                item_id, words, answer = sent.value[item]
                overlap = close_subsequence(words, passage.split(b" ")) / len(words)
                if overlap >= SURE or overlap >= LIKELY and b" " + answer + b" " in b" " + passage + b" ":
                    for column, value in zip(out.values(), (doc_id, item_id, cosine, overlap)):
                        column.append(value)
            return out

        return check

    return map_rows(near, schema, make)


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Search all of ``documents`` for the items of ``benchmark``."""
    return find_leaks(read_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
