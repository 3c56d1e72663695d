"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is bound into one vector by
multiplying the letters' vectors, each rotated by its place; all runs of a text are bundled by adding
them up. A language's prototype is the bundle of its labelled texts, and a text is given the language
whose prototype has the highest cosine with the text's own bundle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

DIMENSIONS = 1024
GRAM = 3
UNKNOWN = "und"
# Texts are bundled in blocks of about so many characters and so many texts at most; longer texts are cut into parts.
BLOCK_LETTERS = 200_000
BLOCK_TEXTS = 1_000
# Runs of letters are expanded into vectors so many at a time.
EXPANDED = 8_192


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=10_000)
def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a letter; of 0, the gap between words."""
    return np.random.default_rng([letter, DIMENSIONS]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def letter_grams(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct runs of three letters with their counts, for each part of a text; words are set apart by one gap.

    A part begins with the last two places of the one before, so no run is lost or counted twice.
    """
    text = text or ""
    before = np.zeros(1, np.uint64)
    for at in range(0, max(len(text), 1), BLOCK_LETTERS):
        codes = np.frombuffer(text[at : at + BLOCK_LETTERS].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where(letter_table()[codes], codes, 0)
        end = [0] if at + BLOCK_LETTERS >= len(text) else []
        padded = np.concatenate([before, letters, end]).astype(np.uint64)
        padded = padded[(padded != 0) | np.append(True, padded[:-1] != 0)]  # one gap for each run of other characters
        keys = padded[:-2] << np.uint64(42) | padded[1:-1] << np.uint64(21) | padded[2:]
        yield np.unique(keys[padded[1:-1] != 0], return_counts=True)
        before = padded[-2:]


def gram_vectors(keys: np.ndarray) -> np.ndarray:
    """Bind each run of letters into one vector."""
    places = [(keys >> np.uint64(shift)) & np.uint64(0x1FFFFF) for shift in (42, 21, 0)]
    bound = np.ones((len(keys), DIMENSIONS), np.int8)
    for turn, place in enumerate(places):
        letters, which = np.unique(place, return_inverse=True)
        bound *= np.stack([np.roll(letter_vector(int(c)), turn) for c in letters])[which]
    return bound


def bundles(grams: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The bundle of each text, or part of one, given its runs of letters."""
    every, which = np.unique(np.concatenate([k for k, _ in grams]), return_inverse=True)
    rows = np.repeat(np.arange(len(grams)), [len(k) for k, _ in grams])
    numbers = np.concatenate([n for _, n in grams])
    total = np.zeros((len(grams), DIMENSIONS), np.float32)
    for at in range(0, len(every), EXPANDED):
        some = every[at : at + EXPANDED]
        here = (which >= at) & (which < at + EXPANDED)
        counts = np.zeros((len(grams), len(some)), np.float32)
        counts[rows[here], which[here] - at] = numbers[here]
        total += counts @ gram_vectors(some).astype(np.float32)
    return total


def text_blocks(texts: pa.Array) -> Iterator[tuple[list[int], list[tuple[np.ndarray, np.ndarray]]]]:
    """The runs of letters of the texts, a few texts at a time, with the place of the text that each belongs to."""
    places, block, size = [], [], 0
    for place, text in enumerate(texts):
        for grams in letter_grams(text.as_py()):
            places.append(place)
            block.append(grams)
            size += int(grams[1].sum())
            if size > BLOCK_LETTERS or len(block) >= BLOCK_TEXTS:
                yield places, block
                places, block, size = [], [], 0
    if block:
        yield places, block


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each language from all rows with ``text`` and a non-null ``lang``.

    Tasks add up their own texts, so what is shuffled and returned is one vector per language.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for places, block in text_blocks(batch.column("text")):
                own = np.array([langs[p] for p in places])
                for lang in np.unique(own):
                    grams = [g for g, yes in zip(block, own == lang, strict=True) if yes]
                    keys, which = np.unique(np.concatenate([k for k, _ in grams]), return_inverse=True)
                    totals = np.bincount(which, np.concatenate([n for _, n in grams]), len(keys))
                    bundle = bundles([(keys, totals)])[0].astype(np.int64)
                    sums[str(lang)] = sums.get(str(lang), 0) + bundle
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS), "total": total})

    parts = labelled.where("lang IS NOT NULL").select("lang", "text").mapInArrow(add_up, "lang string, place long, total long")
    prototypes: dict[str, np.ndarray] = {}
    for r in parts.groupBy("lang", "place").agg(F.sum("total").alias("total")).collect():
        prototypes.setdefault(r.lang, np.zeros(DIMENSIONS))[r.place] = r.total
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype (0 at least).

    Texts that are null or have no letter get ``und`` and 0, as does every text if nothing was learned.
    All rows are kept; earlier columns of these names are replaced. Ties go to the first language.
    """
    docs = docs.drop("lang_pred", "score")
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.zeros((batch.num_rows, DIMENSIONS), np.float32)
            for places, block in text_blocks(batch.column("text")):
                np.add.at(own, places, bundles(block))
            norms = np.linalg.norm(own, axis=1)
            cosines = own @ matrix.T / np.maximum(norms, 1e-9)[:, None]
            known = (norms > 0) & (len(names) > 0)
            langs = [names[int(row.argmax())] if yes else UNKNOWN for yes, row in zip(known, cosines, strict=True)]
            scores = [float(np.clip(row.max(), 0, 1)) if yes else 0.0 for yes, row in zip(known, cosines, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"]
            )

    return docs.mapInArrow(identify, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fifth that no prototype learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, tables, "documents")
    prototypes = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), prototypes).drop("text")
