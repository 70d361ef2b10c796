"""Near-duplicate documents by the similarity of their word shingles.

1. Documents with the same set of shingles become one node with a MinHash
   signature. Nodes with an equal band of the signature share a bucket.
2. Each node is compared with one node of each of its buckets, a different one
   in each. Signatures are compared a batch at a time: a pair is dropped as soon
   as the posterior probability that its similarity reaches the threshold is
   below ``MISS``. The best survivor of each node is verified on the full sets.
3. In buckets that still hold several components, nodes outside the component of
   the compared one meet all others, with the same tests. So no bucket is
   capped, and the many pairs inside one component are never made.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.common import LOWER, map_rows, read_documents, saved, texts
from staymart.llm.components import components

WORDS = 5
SIMILARITY = 0.75
BANDS, ROWS = 36, 5
HASHES = BANDS * ROWS
BATCH = 36
MISS = 1e-5
PARITY_BITS = 4096
# Ids of documents are sent to every task up to this number, and joined by shuffle beyond.
SENT_IDS = 1_000_000

_random = np.random.default_rng(20)
WORD_FACTORS = _random.integers(1 << 62, size=WORDS, dtype="u8") * 2 + 1
FACTORS = (_random.integers(1 << 31, size=(HASHES, 1), dtype="u4") * 2 + 1).astype("u4")
SHIFTS = _random.integers(1 << 32, size=(HASHES, 1), dtype="u4")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; of all words
    together if there are fewer."""
    import xxhash

    words = text.encode().translate(LOWER).split()
    if not words:
        return np.empty(0, "u8")
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    size = min(WORDS, len(h))
    total = np.full(len(h) - size + 1, size, "u8")
    for k in range(size):
        total += h[k:len(h) - size + 1 + k] * WORD_FACTORS[k]
    return np.unique(mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, for any size of set."""
    least = np.full(HASHES, 0xFFFFFFFF, "u4")
    low = (hashes >> np.uint64(32)).astype("u4")
    for at in range(0, len(low), 1024):
        np.minimum(least, (low[at:at + 1024] * FACTORS + SHIFTS).min(1), out=least)
    return least


def least_matches(similarity: float = SIMILARITY, miss: float = MISS) -> list[tuple[int, int]]:
    """For each batch end n, the matches among n hashes below which a pair is dropped.

    With every similarity equally likely beforehand, m matches of n leave a
    Beta(m + 1, n - m + 1) posterior.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log(1 - s)
            density = np.exp(log - log.max())
            if density[s >= similarity].sum() >= miss * density.sum():
                bounds.append((n, m))
                break
    return bounds


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, signature, bands) of every text."""
    def make():
        import xxhash

        def sketch(rows: dict) -> dict:
            out = {"doc_id": rows["doc_id"], "n_shingles": [], "digest": [], "signature": [], "bands": []}
            for text in rows["text"]:
                found = shingles(text)
                least = signature(found)
                out["n_shingles"].append(len(found))
                out["digest"].append(xxhash.xxh3_128_digest(found.tobytes()))
                out["signature"].append(least.astype("<u2").view("<i2"))  # low halves are enough to compare
                out["bands"].append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - (1 << 63)
                                     for k, band in enumerate(least.reshape(BANDS, ROWS))])
            return out

        return sketch

    return map_rows(texts(docs), "doc_id long, n_shingles long, digest binary, signature array<short>, bands array<long>", make)


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that pass the sequential test, with their matching hashes."""
    one, two = (nodes.select(F.col("node").alias(c), F.col("signature").alias(f"of_{c}")) for c in ("a", "b"))

    def make():
        bounds = least_matches()

        def test(rows: dict) -> dict:
            one, two = (np.array(rows[c], "i2").reshape(-1, HASHES) for c in ("of_a", "of_b"))
            left, matches, at = np.arange(len(one)), np.zeros(len(one), "i8"), 0
            for n, least in bounds:
                matches[left] += (one[left, at:n] == two[left, at:n]).sum(1)
                left, at = left[matches[left] >= least], n
            a, b = np.array(rows["a"], "i8"), np.array(rows["b"], "i8")
            return {"a": a[left], "b": b[left], "matches": matches[left]}

        return test

    return map_rows(pairs.join(one, "a").join(two, "b"), "a long, b long, matches long", make, rows=4096)


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents with the given doc_ids."""
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi")


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = saved(pairs.select("a", "b"), "pairs")
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    involved = saved(texts_of(ids, docs), "pair-texts")
    one, two = (involved.select(F.col("doc_id").alias(c), F.col("text").alias(f"of_{c}")) for c in ("a", "b"))

    def make():
        def check(rows: dict) -> dict:
            sets = {text: shingles(text) for text in {*rows["of_a"], *rows["of_b"]}}
            out = {"a": [], "b": []}
            for a, b, x, y in zip(rows["a"], rows["b"], rows["of_a"], rows["of_b"]):
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * common >= 100 * SIMILARITY * (len(sets[x]) + len(sets[y]) - common):
                    out["a"].append(a)
                    out["b"].append(b)
            return out

        return check

    return saved(map_rows(pairs.join(one, "a").join(two, "b"), "a long, b long", make), "verified")


def with_parities(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each node, for every bit of its sketch, whether an odd number of shingles falls on it.

    A bit differs between two nodes only if a shingle that just one of them has
    falls on it. So the differing bits never outnumber the differing shingles.
    """
    def make():
        def parities(rows: dict) -> dict:
            odd = [np.bincount((shingles(text) % PARITY_BITS).astype("i8"), minlength=PARITY_BITS) % 2 for text in rows["text"]]
            return {"node": rows["doc_id"], "parities": [np.packbits(bits.astype("u1")).view("i8") for bits in odd]}

        return parities

    ids = saved(nodes.select(F.col("node").alias("doc_id")).distinct(), "open-ids")
    return map_rows(texts_of(ids, docs), "node long, parities array<long>", make)


def different_bits(one: str, two: str) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


def equal_hashes(one: str, two: str) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, equal: total + equal)


def with_component(rows: DataFrame, node: str, found: DataFrame) -> DataFrame:
    """Add the component of a column of nodes; a node without links is its own."""
    of = found.select(F.col("node").alias("of_node"), F.col("component").alias("of_part"))
    joined = rows.join(of, F.col(node) == F.col("of_node"), "left")
    return joined.withColumn(f"{node}_part", F.coalesce("of_part", node)).drop("of_node", "of_part")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if they share at least three quarters of their distinct
    five-word shingles, A-Z lower-cased; component_id is the smallest doc_id that
    links lead to, and that document is kept. A text with fewer than five words
    is one shingle. Null and empty texts are linked with nothing. Rows that share
    a doc_id are versions of one document and lie in one component; rows without
    one stay unlinked, with a null component_id, and are kept.
    """
    docs = texts(docs)
    sketched = saved(sketches(docs), "sketches")
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    nodes = saved(usable.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min_by("signature", "doc_id").alias("signature"),
                                               F.min_by("bands", "doc_id").alias("bands"), F.first("n_shingles").alias("size")), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(crowded, "bucket").select("bucket", "node", "n"), "buckets")
    # the text that copies were made from meets more of them than they meet each other, so it comes first
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    pivots = members.join(met, "node").groupBy("bucket").agg(
        F.max(F.struct("met", "node"))["node"].alias("pivot"),
        F.min(F.struct(F.xxhash64("bucket", "node").alias("order"), "node"))["node"].alias("other"))
    members = saved(members.join(pivots, "bucket"), "pivots")

    stars = members.select(F.col("node").alias("a"), F.explode(F.array("pivot", "other")).alias("b")).where("a <> b").distinct()
    near = saved(likely(stars, nodes), "likely")
    best = near.groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b"))
    links = verified(best, docs)
    # the best pair between each two components that the links left apart
    between = (with_component(with_component(near, "a", components(links)), "b", components(links)).where("a_part <> b_part")
               .groupBy(F.least("a_part", "b_part"), F.greatest("a_part", "b_part"))
               .agg(F.max(F.struct("matches", "a", "b")).alias("best")).select("best.a", "best.b"))
    links = links.unionByName(verified(between, docs))
    found = components(links)

    placed = saved(with_component(with_component(members, "node", found), "pivot", found)
                   .select("bucket", "node", F.col("node_part").alias("part"), "pivot_part"), "placed")
    apart = placed.where("part <> pivot_part")
    open_buckets = apart.select("bucket").distinct()
    others = saved(placed.join(open_buckets, "bucket", "left_semi"), "open-buckets")
    open_nodes = saved(nodes.join(with_parities(others, docs), "node"), "open-nodes")
    columns = ["node", "part", "signature", "bands", "size", "parities"]
    side = lambda rows, c: rows.join(open_nodes, "node").select("bucket", *[F.col(x).alias(f"{c}_{x}") for x in columns])
    # similar sets of a and b shingles differ in at most this many
    most = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("a_size") + F.col("b_size")) + 1e-6
    closer = ((F.col("a_part") != F.col("b_part")) & (F.abs(F.col("a_size") - F.col("b_size")) <= most)
              & (F.array_min(F.array_intersect("a_bands", "b_bands")) == F.col("bucket"))  # one row for each pair
              & (different_bits("a_parities", "b_parities") <= most)
              & (equal_hashes("a_signature", "b_signature") >= least_matches()[-1][1]))
    crossing = (side(apart, "a").join(side(others, "b"), "bucket").where(closer)
                .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct())
    more = verified(crossing, docs)
    final = components(links.unionByName(more)).withColumnRenamed("component", "linked")

    own = nodes.select("digest", "node").join(final, "node", "left").select("digest", F.coalesce("linked", "node").alias("group"))
    result = sketched.select("doc_id", "n_shingles", "digest").join(own, "digest", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("group")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Group the near duplicates of all ``documents``."""
    return near_duplicates(read_documents(spark, root))
