"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text holds some toxic documents too. The risk of a classifier on the
harmless class is therefore estimated as its risk on unlabelled text less the
part that toxic text contributes, which is known from the share of toxic
documents (the class prior) and the confirmed examples. Where noise makes this
estimate negative, it is driven back to zero instead of being followed further
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.common import LOWER, map_rows, read_documents, saved, texts
from staymart.session import table_path

FEATURES = 1 << 18
WORD = re.compile(rb"[a-z\x80-\xff]+")
# Texts that the classifiers learn from, at most: each sees all toxic ones and its own part of the rest.
MAX_TOXIC = 10_000
MAX_UNLABELLED = 40_000
CLASSIFIERS = 4
STEPS = 150
# A word gets a weight if its share of the toxic texts exceeds its share of the
# unlabelled ones by this many standard deviations of a random choice of texts, and
# by as many texts. The more examples there are, the rarer the words that are learnt.
CHANCE = 5
FOLDS = 5


def features(text: str) -> np.ndarray:
    """Numbers of the distinct words of a text, lower-cased and without punctuation."""
    words = set(WORD.findall(text.encode().translate(LOWER)))
    return np.unique(np.fromiter((zlib.crc32(w) % FEATURES for w in words), "i8", len(words)))


def held_out() -> F.Column:
    """One document in five never gives a label for learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def margins(weights: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of the word weights of each text; ``words`` has the texts one after another."""
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights[words], len(lengths))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = STEPS,
          rate: float = 0.03, decay: float = 1e-4) -> np.ndarray:
    """Word weights, with the bias last, by the non-negative risk estimator.

    The loss is the sigmoid of the negative margin. Weights start at the log
    ratio of a word's frequency in toxic and in unlabelled texts; words that
    are not clearly more frequent in toxic texts have none. Steps follow Adam over all texts at once.
    """
    def packed(texts: list[np.ndarray]):
        rows = [np.append(t, FEATURES) for t in texts]  # the last feature is the bias
        return np.concatenate(rows), np.array([len(r) for r in rows])

    (p_words, p_lengths), (u_words, u_lengths) = packed(toxic), packed(unlabelled)
    p_share = np.bincount(p_words, minlength=FEATURES + 1) / len(toxic)
    u_share = np.bincount(u_words, minlength=FEATURES + 1) / len(unlabelled)
    chance = np.sqrt(u_share * (1 - u_share) / len(toxic)) + 1 / len(toxic)
    learnt = p_share - u_share > CHANCE * chance
    learnt[-1] = True
    least = min(1e-3, 1 / len(toxic))
    weights = np.where(learnt, np.log((p_share + least) / (u_share + least)), 0.0)
    weights[-1] = np.log(prior / (1 - prior)) / 2
    first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(margins(weights, p_words, p_lengths), -30, 30)))
        u = 1 / (1 + np.exp(-np.clip(margins(weights, u_words, u_lengths), -30, 30)))
        slope_p = np.bincount(p_words, np.repeat(p * (1 - p), p_lengths), FEATURES + 1) / len(p)
        slope_u = np.bincount(u_words, np.repeat(u * (1 - u), u_lengths), FEATURES + 1) / len(u)
        harmless = slope_u - prior * slope_p
        gradient = harmless - prior * slope_p if u.mean() >= prior * p.mean() else -harmless
        gradient = np.where(learnt, gradient + decay * weights, 0.0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-6)
    weights[-1] = -best_border(margins(weights, p_words, p_lengths) - weights[-1],
                               margins(weights, u_words, u_lengths) - weights[-1], prior)
    return weights


def best_border(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The margin between harmless and toxic with the least non-negative risk of a wrong class."""
    levels = np.unique(np.concatenate([toxic, unlabelled]).round(6))
    borders = (levels[1:] + levels[:-1]) / 2 if len(levels) > 1 else levels + 1
    caught = 1 - np.searchsorted(np.sort(toxic), borders) / len(toxic)
    marked = 1 - np.searchsorted(np.sort(unlabelled), borders) / len(unlabelled)
    return float(borders[np.argmin(prior * (1 - caught) + np.maximum(0, marked - prior * caught))])


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Mean weights of classifiers that each learn from their own part of
    the unlabelled sample; None without any toxic example. Held-out documents take no part."""
    marks = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.max("toxic").alias("toxic")).where(~held_out())
    n_labelled, n_toxic = marks.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic:
        return None
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    open_docs = docs.where(~held_out())
    confirmed = marks.where("toxic = 1").where(part < F.lit(MAX_TOXIC / n_toxic * 1e6)).select("doc_id")
    # about MAX_TOXIC ids at most, so the texts need no shuffle
    toxic = open_docs.join(F.broadcast(confirmed), "doc_id", "left_semi").withColumn("toxic", F.lit(True))
    unlabelled = open_docs.where(part < F.lit(MAX_UNLABELLED / max(1, docs.count()) * 1e6)).withColumn("toxic", F.lit(False))

    def make():
        return lambda rows: {"doc_id": rows["doc_id"], "toxic": rows["toxic"], "words": [features(text) for text in rows["text"]]}

    rows = saved(map_rows(toxic.unionByName(unlabelled), "doc_id long, toxic boolean, words array<long>", make), "toxicity-sample")
    all_members = F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))
    own = F.array(F.pmod(F.xxhash64("doc_id", F.lit("member")), F.lit(CLASSIFIERS)).cast("int"))
    rows = rows.select(F.explode(F.when(F.col("toxic"), all_members).otherwise(own)).alias("member"), "toxic", "words")
    prior = n_toxic / n_labelled

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        groups = [part.words[part.toxic].tolist(), part.words[~part.toxic].tolist()]
        found = [train(*groups, prior).tobytes()] if all(groups) else []
        return pd.DataFrame({"weights": found})

    fitted = rows.groupBy("member").applyInPandas(fit, "weights binary").collect()
    return np.mean([np.frombuffer(row.weights) for row in fitted], axis=0) if fitted else None


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    ``labels`` has doc_id and toxic (1 or 0); rows without either are ignored,
    as is every fifth document, chosen by checksum. Nothing but the text enters
    a score. Null and empty texts have the score of no words at all. Without
    toxic examples every score is 0.
    """
    docs = texts(docs)
    weights = learn(docs, labels)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        w = sent.value

        def rate(rows: dict) -> dict:
            if w is None:
                scores = np.zeros(len(rows["text"]))
            else:
                margin = np.array([w[features(text)].sum() + w[-1] for text in rows["text"]])
                scores = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "score": scores, "predicted": (scores >= 0.5).astype("i4")}

        return rate

    return map_rows(docs.withColumn("held_out", held_out()), "doc_id long, held_out boolean, score double, predicted int", make)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score all of ``documents``, learning from ``labels``."""
    return score(read_documents(spark, root), spark.read.parquet(table_path(root, "labels")))
