"""Benchmark decontamination: passages of benchmark items inside documents.

Both sides are fingerprinted by winnowing: of every ``WINDOW - GRAM + 1`` neighbouring word grams
the one with the smallest hash is kept. A run of WINDOW words that both sides share then has a
fingerprint in common, wherever it stands. Equal fingerprints are joined and extended word by
word, and only runs of WINDOW words or more count, so hashes decide nothing but where to look.

The documents' fingerprints are first looked up in a bitmap of the benchmark's, which has a fixed
size whatever the size of the benchmark, so few of them leave the task that reads the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_root
from .columns import ALNUM_WORD, free_name, word_count

WINDOW = 10
GRAM = 5
BITMAP_BITS = 22

# Lower-cases A-Z and turns everything but letters, digits and bytes beyond ASCII into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

PLACES = "array<struct<key: bigint, start: bigint, before: int, need: int, near: string>>"


def text_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of a-z, 0-9 and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


def gram_hashes(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """One hash per run of ``size`` neighbouring words."""
    total = np.full(len(words) - size + 1, seed, np.uint64)
    for k in range(size):
        total = (total ^ words[k : len(total) + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def fingerprints(words: list[bytes], short: list[int], bitmap: np.ndarray | None = None) -> list[dict]:
    """The fingerprints of a text, each with the words around it that a shared run may need.

    ``short``: lengths below WINDOW; every run of such a length is a fingerprint too, to find items
    that are no longer than that. With a ``bitmap``, only fingerprints whose bit is set are returned.
    """
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    found = []
    for size, reach in [(n, 0) for n in short] + [(GRAM, WINDOW - GRAM)]:
        if len(words) < size + reach:
            continue
        keys = gram_hashes(hashes, size, 2 * size + bool(reach))
        # The first smallest hash of each window; windows that agree on it keep it once.
        windows = np.lib.stride_tricks.sliding_window_view(keys, reach + 1)
        places = np.unique(windows.argmin(1) + np.arange(len(windows)))
        if bitmap is not None:
            low = keys[places] & np.uint64((1 << BITMAP_BITS) - 1)
            places = places[(bitmap[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1]
        for p in places.tolist():
            first = max(0, p - reach)
            near = b" ".join(words[first : p + size + reach]).decode()
            found.append({"key": int(keys[p].astype(np.int64)), "start": p, "before": p - first, "need": size + reach, "near": near})
    return found


def with_fingerprints(texts: DataFrame, short: list[int], bitmap: np.ndarray | None = None) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``places``, the fingerprints of the whole text."""
    schema = texts.drop("text").withColumns({"n_words": F.lit(0).cast("long"), "places": F.lit(None).cast(PLACES)}).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place_type = pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int64()), ("before", pa.int32()), ("need", pa.int32()), ("near", pa.string())]))
        for batch in batches:
            counts, places = [], []
            for text in batch.column("text"):
                words = text_words(text.as_py())
                counts.append(len(words))
                places.append(fingerprints(words, short, bitmap))
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(counts, pa.int64()), pa.array(places, place_type)], [*kept, "n_words", "places"]
            )

    return texts.mapInArrow(scan, schema)


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of 2 ** BITMAP_BITS bits with the bit of every ``key`` set."""
    low = F.col("key").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    slots = keys.groupBy(F.shiftright(low, 6).cast("int").alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 AS int))")).alias("bits")
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for r in slots.collect():  # at most one row per slot
        bitmap[r.slot] = r.bits
    return bitmap.view(np.uint64)


def shared_runs(pairs: DataFrame) -> DataFrame:
    """Extend equal fingerprints word by word; keep the runs of at least ``need`` words.

    In: ``row``, ``start``, ``before``, ``near``, ``need`` of the document, ``item_before``, ``item_near``,
    ``item_id``. Out: ``row``, ``first`` and ``last`` (exclusive) word of the run, ``item_id``.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                mine, other = r["near"].split(" "), r["item_near"].split(" ")
                i, j = r["before"], r["item_before"]
                left = right = 0
                while left < min(i, j) and mine[i - left - 1] == other[j - left - 1]:
                    left += 1
                while right < min(len(mine) - i, len(other) - j) and mine[i + right] == other[j + right]:
                    right += 1
                if left + right >= r["need"]:
                    found.append({"row": r["row"], "first": r["start"] - left, "last": r["start"] + right, "item_id": r["item_id"]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("row", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("item_id", pa.string())]))

    return pairs.mapInArrow(extend, "row long, first long, last long, item_id string")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    A document's word is hit if it lies in a run of WINDOW words that an item has too; an item of
    fewer words counts as one run. ``n_hit`` counts the hit words, ``items`` holds the sorted item IDs
    as text. Null or empty texts have no words and no hits, on either side; rows that repeat an
    item ID count as one item, a null item ID as none. Further columns are ignored.
    """
    work_root(docs.sparkSession)  # checkpoints need the session's shared folder
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL")
    lengths = items.select(word_count(F.col("text"), ALNUM_WORD).alias("n")).where(f"n BETWEEN 1 AND {WINDOW - 1}").distinct()
    short = sorted(r.n for r in lengths.collect())  # fewer than WINDOW rows
    item_places = (
        with_fingerprints(items, short)
        .select("item_id", "n_words", F.inline("places"))
        .where(f"need = least(n_words, {WINDOW})")
        .select("key", F.col("before").alias("item_before"), F.col("near").alias("item_near"), "item_id")
        .distinct()
        .checkpoint()
    )
    texts = docs.select("doc_id", "text")
    scanned = with_fingerprints(texts, short, key_bitmap(item_places)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    runs = shared_runs(scanned.select("row", F.inline("places")).join(item_places, "key").drop("key")).distinct()
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("first", "last"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(a["end"], r["first"]))).alias("n"),
            F.greatest(a["end"], r["last"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    hits = runs.groupBy("row").agg(covered.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return scanned.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no run of words with an item, with all their columns."""
    hit = benchmark_hits(docs, benchmark).where("n_hit > 0")
    key = free_name(docs, "hit_id")
    return docs.join(hit.select(F.col("doc_id").alias(key)), F.col("doc_id").eqNullSafe(F.col(key)), "left_anti")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark words in all documents, with a digest of the items found."""
    found = benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )
