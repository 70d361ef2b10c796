"""Licence notices in texts, found by MinHash and verified on whole shingles.

Texts are cut into overlapping windows of eight words, so that every five-word
shingle lies in exactly one window. A window that holds one shingle of a notice
among its four agrees with the notice in each hash function with a probability
of a quarter; ``HASHES`` functions miss it once in 10,000 times. Notices found
this way are confirmed by the share of their shingles that the text holds. Where
the wordings of licences overlap, the one that accounts for more of the text counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.common import read_documents, saved, texts
from staymart.llm.license_notices import NOTICES

SHINGLE = 5
WINDOW = 8
STRIDE = WINDOW - SHINGLE + 1
HASHES = 32
CONTAINMENT = 0.75
# Rows that are sent to every task up to this number, and joined by shuffle beyond.
SENT_ROWS = 1_000_000


def words_of(text: str) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def windows(words: str, stride: int) -> Column:
    """Windows at every ``stride`` words; a short text is one window."""
    last = F.greatest(F.lit(0), F.size(words) - SHINGLE)
    return F.transform(F.sequence(F.lit(0), last, F.lit(stride)), lambda i: F.slice(words, i + 1, WINDOW))


def window_keys(df: DataFrame, keep: list[str], stride: int) -> DataFrame:
    """(..., band, key): for each window and hash function, the least value over its shingles."""
    cut = df.select(*keep, words_of("text").alias("words"))
    cut = cut.select(*keep, F.explode(windows("words", stride)).alias("window"))
    names = [f"shingle_{at}" for at in range(STRIDE)]
    hashes = [F.xxhash64(*[F.get("window", F.lit(at + k)) for k in range(SHINGLE)]) for at in range(STRIDE)]
    held = [h if at == 0 else F.when(F.size("window") >= at + SHINGLE, h).otherwise(hashes[0]) for at, h in enumerate(hashes)]
    hashed = cut.select(*keep, *[h.alias(name) for h, name in zip(held, names)])
    return (hashed.select("*", F.explode(F.sequence(F.lit(0), F.lit(HASHES - 1))).alias("band"))
            .select(*keep, "band", F.least(*[F.xxhash64(name, "band") for name in names]).alias("key")))


def shingles_of(words: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - SHINGLE + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def scan_licenses(docs: DataFrame, notices: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Licences that texts mention: doc_id, license and containment.

    ``notices`` has license and text; a licence may have several wordings, of
    which the best counts. A licence is left out if all that the text holds of it
    belongs to a better match. Rows that share a doc_id, or have none, count as one
    document. Null and empty texts and notices match nothing.
    """
    docs = texts(docs)
    notices = notices.where(F.size(words_of("text")) > 0).select("license", F.col("text").alias("notice"), "text")
    known = saved(window_keys(notices, ["license", "notice"], 1).drop("band").distinct(), "notice-keys")
    known = F.broadcast(known) if known.count() <= SENT_ROWS else known
    hits = saved(window_keys(docs, ["doc_id"], STRIDE).join(known, "key").select("doc_id", "license", "notice").distinct(),
                 "license-candidates").withColumnRenamed("doc_id", "candidate")
    n_hits = hits.count()
    hits = hits.select("candidate", "license", words_of("notice").alias("notice_words"))
    hits = hits.select("candidate", "license", shingles_of("notice_words").alias("wanted"))
    hits = hits.groupBy("candidate").agg(F.collect_list(F.struct("license", "wanted")).alias("notices"))
    hits = F.broadcast(hits) if n_hits <= SENT_ROWS else hits
    held = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("candidate")))
    held = held.select("doc_id", "notices", words_of("text").alias("words"))
    # stored, or each notice would compute the text's shingles anew
    held = saved(held.select("doc_id", "notices", shingles_of("words").alias("own")), "license-shingles")

    def match(hit: Column) -> Column:
        wanted = hit["wanted"]
        found = F.array_intersect(wanted, "own")
        return F.struct(hit["license"].alias("license"), found.alias("found"), (F.size(found) / F.size(wanted)).alias("containment"))

    held = held.select("doc_id", F.transform("notices", match).alias("matches"))
    held = held.select("doc_id", F.filter("matches", lambda m: m["containment"] >= containment).alias("matches"))
    held = saved(held.where(F.size("matches") > 0), "license-matches")

    def outdone(m: Column) -> Column:
        def better(other: Column) -> Column:
            more = F.size(other["found"]) > F.size(m["found"])
            closer = (F.size(other["found"]) == F.size(m["found"])) & (other["containment"] > m["containment"])
            return (other["license"] != m["license"]) & (more | closer) & (F.size(F.array_except(m["found"], other["found"])) == 0)

        return F.exists("matches", better)

    best = held.select("doc_id", F.explode(F.filter("matches", lambda m: ~outdone(m))).alias("match"))
    return best.groupBy("doc_id", "match.license").agg(F.max("match.containment").alias("containment"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Scan all of ``documents`` for the usual licence notices."""
    return scan_licenses(read_documents(spark, root), spark.createDataFrame(NOTICES, "license string, text string"))
