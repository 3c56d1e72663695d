"""Near-duplicate documents by MinHash: minima of many universal hashes, banding, exact verification.

A document is the set of its word shingles. Documents with equal sets are one class from the start,
and only one of each class goes on. Its hash minima are grouped into bands, and documents that agree in
a whole band are candidates. They are compared in two passes, so that large groups of copies are
never paired with each other: first every document with its most similar earlier one, and then
only those that the links found so far leave in different groups. Sketches rule out most unlike pairs:
one bit per minimum, and the parity of the shingles in each of 512 classes, which can't differ
in more classes than the sets differ in shingles. Long sets fill so few classes up, so what is left is told apart
by parities whose number grows with the set. What remains is confirmed on the full sets.

Groups are connected components, found by large-star and small-star steps in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from ..sources.tables import read_table, work_root
from .columns import free_name, in_bitmap

# 32 bands of 6 minima: of two documents with a similarity of 0.85, three in ten million agree in no
# band, and with 0.8 six in a hundred thousand.
BANDS = 32
ROWS = 6
MINIMA = BANDS * ROWS
# A sketch may be so many standard deviations away from what the threshold lets expect.
MARGIN = 5
# Close copies agree in most bands, so the first pass looks at some of them only.
FIRST_BANDS = 6
PARITY_BITS = 512
# The parities that grow with the set have so many classes per shingle or up to twice as many. With 4, sets of 1,500
# shingles and a similarity of 0.78 are told from those of 0.8.
CLASSES_PER_SHINGLE = 4
CHUNK = 512


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words; a shorter text is one shingle.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k : len(total) + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


@lru_cache(maxsize=1)
def universal_hashes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors and summands of the hash functions a * x + b, and room for their values."""
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 2**32, MINIMA, np.uint32) for _ in range(2))
    return a | np.uint32(1), b, np.empty((CHUNK, MINIMA), np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    a, b, room = universal_hashes()
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(low), CHUNK):
        part = low[at : at + CHUNK, None]
        values = room[: len(part)]
        np.multiply(part, a, out=values)
        np.add(values, b, out=values)
        np.minimum(least, values.min(0), out=least)
    return least


def parities(shingles: np.ndarray, classes: int) -> np.ndarray:
    """Per class of hashes, whether the set has an odd number of them, packed into bytes."""
    return np.packbits((np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes) & 1).astype(np.uint8))


def least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles in which the sets behind two long parities differ at least.

    Both numbers of classes are powers of two, so the classes of the larger one fall into those of the smaller.
    """
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: ``n_shingles``, ``digest`` of the set, ``bands`` (a key each), ``sketch`` (a bit per minimum, then parities) and ``parities`` that grow with the set."""
    fields = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.string()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("parities", pa.binary())]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                shingles = shingle_set(text.as_py(), size)
                row = {"doc_id": doc_id, "n_shingles": len(shingles), "digest": None, "bands": [], "sketch": [], "parities": None}
                if len(shingles):
                    least = minima(shingles)
                    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
                    for column in least.reshape(BANDS, ROWS).T.astype(np.uint64):
                        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
                        keys ^= keys >> np.uint64(29)
                    minimum_bits = np.packbits(((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).astype(np.uint8))
                    sketch = np.concatenate([minimum_bits, parities(shingles, PARITY_BITS)]).view(np.int64)
                    classes = max(64, 1 << (CLASSES_PER_SHINGLE * len(shingles) - 1).bit_length())
                    row |= {"digest": xxh3_128_hexdigest(shingles.tobytes()), "bands": keys.view(np.int64), "sketch": sketch, "parities": parities(shingles, classes).tobytes()}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, digest string, bands array<long>, sketch array<long>, parities binary")


def of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` in a pair (``a``, ``b``), and for a few others that share a bit with one."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    rows = in_bitmap(rows.where("doc_id IS NOT NULL"), F.xxhash64("doc_id"), ids.select(F.xxhash64("id").alias("key")))
    return rows.dropDuplicates(["doc_id"]).checkpoint()


def possible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that may be similar enough by their long parities; no link is lost."""
    rows = of_pairs(signed.select("doc_id", F.struct("n_shingles", "parities").alias("set")), pairs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = x.as_py(), y.as_py()
                apart = least_difference(x["parities"], y["parities"])
                keep.append(apart * (100 + percent) <= (x["n_shingles"] + y["n_shingles"]) * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(rows.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
        .join(rows.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(compare, "a long, b long")
    )


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough.

    Only texts of documents in a pair are shuffled, give or take a few that share a bit with one.
    """
    texts = of_pairs(docs.select("doc_id", "text"), pairs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, mine = [], None, None
            for text, other in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                if mine is None or text.as_py() != last:
                    last = text.as_py()
                    mine = shingle_set(last, size)
                theirs = shingle_set(other.as_py(), size)
                shared = len(np.intersect1d(mine, theirs, assume_unique=True))
                keep.append(100 * shared >= percent * (len(mine) + len(theirs) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The least ID that each linked ID (``a``, ``b``) can reach: ``id``, ``component``.

    Large-star links every larger neighbour of an ID to the least one around it, small-star the
    others; both in turn until no link changes leave a star around the least ID of each component.
    """

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct().checkpoint()  # u > v again
        lowest = least(large)
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if the shared part of their shingle sets is at least ``percent`` of their
    union. ``component_id`` is the least ID that can be reached over links, and that document is
    ``kept``. Null and blank texts have no shingles and are linked with nothing. Rows with the same
    ID count as one document; rows without an ID are kept and have no component.
    """
    work_root(docs.sparkSession)  # checkpoints need the session's shared folder
    signed = signatures(docs, shingle_words).checkpoint()
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "sketch"), "doc_id").alias("d")).select("digest", "d.*").checkpoint()
    bands = classes.select("doc_id", F.posexplode("bands").alias("band_no", "band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    signs = classes.select("doc_id", "n_shingles", "sketch")
    members = bands.join(shared, "band").join(signs, "doc_id").checkpoint()

    def differ(first: int, last: int) -> Column:
        words = [F.bit_count(F.get("x.sketch", F.lit(k)).bitwiseXOR(F.get("y.sketch", F.lit(k)))) for k in range(first, last)]
        return sum(words[1:], words[0])

    # Bits in which the sketches of minima differ, at most, and shingles that only one set has.
    apart = (1 - percent / 100) / 2
    most = math.ceil(MINIMA * apart + MARGIN * math.sqrt(MINIMA * apart * (1 - apart)))
    n_both = F.col("x.n_shingles") + F.col("y.n_shingles")
    similar = (
        (F.col("x.doc_id") < F.col("y.doc_id")) & (differ(0, MINIMA // 64) <= most)
        & (differ(MINIMA // 64, (MINIMA + PARITY_BITS) // 64) * (100 + percent) <= n_both * (100 - percent))
    )

    some = members.where(F.col("band_no") < FIRST_BANDS)
    firsts = some.where("doc_id = first")
    closest = (
        firsts.alias("x").join(some.alias("y"), (F.col("x.band") == F.col("y.band")) & similar)
        .groupBy(F.col("y.doc_id").alias("b")).agg(F.min_by("x.doc_id", F.struct(differ(0, MINIMA // 64), F.col("x.doc_id"))).alias("a"))
        .select("a", "b").checkpoint()
    )
    links = confirmed(possible(closest, signed, percent).checkpoint(), docs, shingle_words, percent).checkpoint()

    grouped = (
        members.join(connected_components(links), F.col("doc_id") == F.col("id"), "left")
        .select("band", "doc_id", "n_shingles", "sketch", F.coalesce("component", "doc_id").alias("group"))
        .checkpoint()
    )
    others = (
        grouped.alias("x").join(grouped.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.group") != F.col("y.group")) & similar)
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
        .join(closest, ["a", "b"], "left_anti").checkpoint()
    )
    links = links.unionByName(confirmed(possible(others, signed, percent).checkpoint(), docs, shingle_words, percent))

    components = connected_components(links)
    heads = classes.select("digest", F.col("doc_id").alias("head")).join(components, F.col("head") == F.col("id"), "left")
    heads = heads.select("digest", F.coalesce("component", "head").alias("component_id"))
    found = signed.join(heads, "digest", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    )
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all columns of ``docs``. Rows with the same ID stay or go together."""
    gone = near_duplicates(docs, shingle_words, percent).where("NOT kept")
    key = free_name(docs, "gone_id")
    return docs.join(gone.select(F.col("doc_id").alias(key)), F.col("doc_id") == F.col(key), "left_anti")


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 % or more."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, percent=85)
