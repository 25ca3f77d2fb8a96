"""Count tokens of texts, encoding each distinct text once and remembering its count.

The cache is a Parquet table of (tokenizer digest, text digest, tokens). A run looks its
texts up by both digests, encodes only distinct texts without an entry and appends
them. A new tokenizer file or library version has another digest, so old counts stay
valid and are never mixed up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.session import run_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
BATCH_BYTES = 1 << 18


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer's file and of the library version that reads it."""
    import sentencepiece
    import tokenizers
    library = sentencepiece if path.endswith(".model") else tokenizers
    with open(path, "rb") as file:
        return hashlib.sha256(library.__version__.encode() + b"\n" + file.read()).hexdigest()


def _counter(model: bytes, kind: str):
    """A function from a list of texts to their token counts."""
    if kind == "model":
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encode_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """(digest, n_tokens) for rows of (digest, text), by the library the file belongs to."""
    with open(tokenizer_path, "rb") as file:
        model = texts.sparkSession.sparkContext.broadcast(file.read())  # a few MB, whatever the data
    kind = tokenizer_path.rpartition(".")[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(model.value, kind)
        for batch in batches:
            counts, group, size = [], [], 0
            for text in batch.column("text"):
                group.append(text.as_py())
                size += len(group[-1])
                if size >= BATCH_BYTES:
                    counts += count(group)
                    group, size = [], 0
            counts += count(group) if group else []
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for each row of docs (doc_id, text).

    NULL texts count as empty, which have 0 tokens. Repeated rows each get a row. Texts
    are whole: no truncation, padding or added special tokens; a special token's string
    inside a text counts as the library counts it. Other columns are ignored. The cache
    at cache_path is created when missing; a stopped run leaves it as it was.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    _append_misses(spark, keyed, tokenizer_path, version, cache_path)
    counts = _cached(spark, cache_path, version)
    return (keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(counts, "digest", "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _cached(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """Counts of one tokenizer; an entry that two runs added at once counts once."""
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def _append_misses(spark: SparkSession, keyed: DataFrame, tokenizer_path: str, version: str, cache_path: str) -> None:
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    distinct = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(_cached(spark, cache_path, version), "digest", "left_anti")
    (encode_counts(misses, tokenizer_path).select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_path))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary, from a new cache."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, run_folder(spark, "token-counts"))
