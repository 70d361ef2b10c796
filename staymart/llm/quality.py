"""Quality rules: fixed limits first, then an isolation forest on the statistics.

The forest splits random statistics at random values. A document that few splits
separate from the rest is an anomaly. How few is too few is calibrated on
labelled documents, so that hardly any good one is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.common import SPACE, map_rows, read_documents, saved, texts
from staymart.session import table_path

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

TREES = 100
TREE_ROWS = 256
# Labelled documents that the forest grows on, at most.
SAMPLE_ROWS = TREES * TREE_ROWS
# Share of the good labelled documents that the threshold may reject.
GOOD_LOSS = 0.01

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Repetition is left to the fixed limits: as a statistic it also singles out good documents.
STATISTICS = ["word_length", "symbols", "symbol_share"]
SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", " + ", ".join(f"{s} double" for s in STATISTICS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    w = np.array([numbers.setdefault(word, len(numbers)) for word in words], "i8")
    pairs = np.unique(w[:-1] * len(numbers) + w[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + w[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[window] > 1)
    inside = np.zeros(len(w), bool)
    for k in range(3):
        inside[again + k] = True
    return int(inside.sum())


def statistics(docs: DataFrame) -> DataFrame:
    """Counts and shares for each text; all zero for null and empty ones."""
    def make():
        def measure(rows: dict) -> dict:
            out = {name: [] for name in [*COUNTS, *STATISTICS]}
            for text in rows["text"]:
                raw = text.encode()
                words = raw.split()
                lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]
                spaces = len(raw) - len(raw.translate(None, SPACE))
                chars, n = len(text) - spaces, max(1, len(words))
                symbols = len(raw) - len(raw.translate(None, SYMBOLS))
                row = [len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words),
                       chars / n, symbols / n, symbols / max(1, chars)]
                for column, value in zip(out.values(), row):
                    column.append(value)
            return {"doc_id": rows["doc_id"], **out}

        return measure

    return map_rows(texts(docs), SCHEMA, make)


def passes_limits() -> F.Column:
    """At least 50 words, and no more than half of them in repeated windows."""
    return (F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass
class Forest:
    """Trees as arrays: node k of a tree has the children 2k+1 and 2k+2."""

    feature: np.ndarray  # -1 at a leaf
    value: np.ndarray
    length: np.ndarray  # expected path length at a leaf

    def path_length(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        row = np.arange(len(x))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(x), "i8")
            while (inner := feature[node] >= 0).any():
                right = x[row, np.maximum(feature[node], 0)] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return total / len(self.feature)


def expected_length(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    random = np.random.default_rng(seed)
    depth = max(1, int(np.ceil(np.log2(max(2, min(rows, len(x)))))))
    size = 2 ** (depth + 1) - 1
    forest = Forest(np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size)))
    for t in range(trees):
        nodes = [(0, 0, x[random.permutation(len(x))[:rows]])]
        while nodes:
            k, level, part = nodes.pop()
            spread = np.flatnonzero(part.max(0) > part.min(0)) if len(part) else []
            if level == depth or not len(spread):
                forest.length[t, k] = level + expected_length(len(part))
                continue
            f = random.choice(spread)
            forest.feature[t, k], forest.value[t, k] = f, v = f, random.uniform(part[:, f].min(), part[:, f].max())
            right = part[:, f] >= v
            nodes += [(2 * k + 1, level + 1, part[~right]), (2 * k + 2, level + 1, part[right])]
    return forest


def with_path_length(measured: DataFrame, forest: Forest) -> DataFrame:
    names = [f"{f.name} {f.dataType.simpleString()}" for f in measured.schema]

    def make():
        return lambda rows: rows | {"path_length": forest.path_length(np.array([rows[s] for s in STATISTICS]).T)}

    return map_rows(measured, ", ".join([*names, "path_length double"]), make, rows=10_000)


def assess(docs: DataFrame, labels: DataFrame, good_loss: float = GOOD_LOSS) -> DataFrame:
    """Judge every document: counts, base_failed and kept, one row per input row.

    ``labels`` has doc_id and quality (1 good, 0 bad; rows without either are
    ignored). The threshold is a path length below which at most ``good_loss`` of
    the good labelled documents lie, and no higher than the bad ones reach. Without any good labelled
    document that passes the fixed limits, these alone decide. Null and empty
    texts have no words and fail.
    """
    measured = saved(statistics(docs), "statistics").withColumn("base_failed", ~passes_limits())
    marks = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.min("quality").alias("quality"))
    known = measured.where("not base_failed").join(marks, "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).select(*STATISTICS).toPandas().to_numpy()
    if not len(sample):
        return measured.withColumn("kept", ~F.col("base_failed"))
    forest = grow_forest(sample)
    good, bad = (F.when(F.col("quality") == q, F.col("path_length")) for q in (1, 0))
    limit = (with_path_length(known, forest).agg(F.least(F.percentile_approx(good, good_loss, 10_000), F.max(bad) + 1e-9),
                                                 F.count(good)).first())
    judged = with_path_length(measured, forest)
    anomalous = F.col("path_length") < limit[0] if limit[1] else F.lit(False)
    return judged.withColumn("kept", ~F.col("base_failed") & ~anomalous)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Judge all of ``documents``, calibrated on ``labels``."""
    judged = assess(read_documents(spark, root), spark.read.parquet(table_path(root, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
