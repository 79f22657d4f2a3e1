"""Token counts kept in a cache, so that only texts not seen before are encoded.

A count depends on the text and the tokenizer alone.  The cache holds one row per digest of a text and
digest of a tokenizer (its file and its library's version).  A run looks up every document, encodes
each missing text once, however many documents share it, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table, stored
from marketmart.llm.words import slices
from marketmart.sources.store import dataset_root

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def load_tokenizer(suffix: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts for a ``.model`` or ``.json`` tokenizer file."""
    if suffix == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _encoder(suffix: str, content: bytes, name: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_tokenizer(suffix, content)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.array([name] * part.num_rows),
                     pa.array(count(part.column("text").to_pylist()), pa.int64())],
                    names=["digest", "tokenizer", "n_tokens"])

    return encode


def _read_cache(spark: SparkSession, cache: str, name: str) -> DataFrame | None:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def count_tokens(documents: DataFrame, key: str, text: str, tokenizer: str, cache: str) -> DataFrame:
    """Return key, n_bytes and n_tokens for every row; new counts go to the folder ``cache``.

    ``tokenizer`` is the path of a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file.  Counts
    leave out begin, end and added special tokens.  A null text counts as empty.  Every row gives one
    row, also when keys are null or repeated.
    """
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    suffix = os.path.splitext(tokenizer)[1]
    library = {".model": "sentencepiece", ".json": "tokenizers"}[suffix]
    name = f"{library}-{version(library)}-{hashlib.sha256(content).hexdigest()}"

    whole = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    whole = whole.withColumn("digest", F.unhex(F.sha2("text", 256)))
    wanted = stored(whole.select("key", F.octet_length("text").cast("long").alias("n_bytes"), "digest"),
                    "text-digests")
    known = _read_cache(spark, cache, name)
    texts = whole
    if known is not None:
        missing = stored(wanted.select("digest").distinct().join(known, "digest", "left_anti"), "missing-digests")
        texts = whole.join(missing, "digest", "left_semi")
    (texts.groupBy("digest").agg(F.first("text").alias("text"))
     .mapInArrow(_encoder(suffix, content, name), CACHE_SCHEMA)
     .write.mode("append").parquet(cache))
    # Runs that overlap may both have stored a text's count.
    # Only the wanted digests are looked up, however many texts the cache has seen before.
    held = _read_cache(spark, cache, name).join(wanted.select("digest"), "digest", "left_semi")
    counts = stored(held.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")),
                    "token-counts")
    return wanted.join(counts, "digest").select(F.col("key").alias(key), "n_bytes", "n_tokens")


def counted_documents(documents: DataFrame, location: str, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_bytes and n_tokens of ``documents``, with the cache that belongs to ``location``.

    ``tokenizer`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents, "doc_id", "text", tokenizer, dataset_root(documents.sparkSession, location, "token_counts"))


def document_token_counts(spark: SparkSession, location: str, tokenizer: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether there are more than ``limit``."""
    counted = counted_documents(read_table(spark, location, "documents"), location, tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
