"""Token counts with a digest cache: equal texts are encoded once, also across runs.

The cache is a Parquet table of (text digest, number of tokens), one folder per tokenizer version,
which is named by the digest of the tokenizer's file. A run looks its texts up by digest,
encodes one copy of each missing text and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..sources.tables import new_work_dir, read_table
from .columns import free_name

CACHE_SCHEMA = StructType([StructField("digest", StringType()), StructField("n_tokens", LongType())])

# How byte-level BPE splits a text before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte, and its byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


def is_plain_byte_level(spec: dict) -> bool:
    """Whether a tokenizer file describes byte-level BPE with nothing else before or after it."""
    split, model = spec.get("pre_tokenizer") or {}, spec.get("model") or {}
    return (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space")
        and split.get("use_regex", True)
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        and not any(t.get(k) for t in spec.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word"))
    )


@lru_cache(maxsize=4)
def token_counter(name: str, content: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a text, without begin, end or other added tokens.

    ``.model`` files are read by sentencepiece, others by tokenizers. Plain byte-level BPE is
    encoded by tiktoken from the same vocabulary and merges, which gives the same tokens several
    times faster; texts that it refuses go to tokenizers.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(pieces.encode(text))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    from tokenizers import Tokenizer

    spec = json.loads(content)
    tokenizer = Tokenizer.from_str(content.decode())
    slow = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if not is_plain_byte_level(spec):
        return slow
    import tiktoken

    byte = byte_of_character()
    as_bytes = lambda token: bytes(byte[c] for c in token)
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    ranks = {bytes([b]): k for k, b in enumerate(byte.values())}
    for left, right in merges:
        ranks.setdefault(as_bytes(left + right), len(ranks))
    special = {t["content"]: len(ranks) + k for k, t in enumerate(spec.get("added_tokens", []))}
    fast = tiktoken.Encoding(name, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def count(text: str) -> int:
        try:
            return len(fast.encode(text, allowed_special="all"))
        except Exception:  # its pattern matcher gives up on very long runs of white space
            return slow(text)

    return count


def text_digest(text: Column) -> Column:
    """Digest of a text's content. Null counts as empty; nothing else may be normalised, as it would change the tokens."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs`` by its ``text``, with the cache in folder ``cache``.

    The tokenizer's file is read here and sent to the executors. Null and empty texts have no
    tokens. Rows are kept as they are, repeated ones too.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    name = os.path.basename(tokenizer_file)
    folder = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(content).hexdigest()}"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(folder)  # so that there is one to read
    stored = spark.read.schema(CACHE_SCHEMA).parquet(folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(name, content)
        for batch in batches:
            counts = [count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    texts = docs.select(text_digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    missing = texts.dropDuplicates(["digest"]).join(stored.select("digest"), "digest", "left_anti")
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(folder)

    # Two runs at once may both have stored a text.
    docs = docs.drop("n_tokens")
    key = free_name(docs, "text_digest")
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(folder)
        .groupBy(F.col("digest").alias(key)).agg(F.first("n_tokens").alias("n_tokens"))
    )
    return docs.withColumn(key, text_digest(F.col("text"))).join(counts, key, "left").select(*docs.columns, "n_tokens")


def document_token_counts(spark: SparkSession, tables: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of all documents, and whether a document exceeds ``limit`` tokens.

    Uses a cache of its own; pass a lasting folder to :func:`count_tokens` to keep counts between runs.
    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = read_table(spark, tables, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file, new_work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
