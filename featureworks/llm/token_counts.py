"""Token counts with a cache of counts by content digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import slices
from featureworks.llm.tokenizers import Memory, parts, splits_at_spaces

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


@lru_cache(maxsize=2)
def _counter(name: str, model: bytes):
    """A function that counts the tokens of a list of texts."""
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    whole = lambda texts: [len(ids) for ids in encoder.encode(texts, num_threads=1)]
    if not splits_at_spaces([encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]) \
            or len(encoder.encode("a  ")) == len(encoder.encode("a")):
        return whole
    # An empty part is a space at the end of a text.
    memory = Memory(lambda words: [n if w else 1 for w, n in zip(words, whole(words))])

    def by_parts(texts: list[str]) -> list[int]:
        words = [parts(t) if t else [] for t in texts]
        known = memory.learn(chain.from_iterable(words))
        return [sum(map(known.__getitem__, w)) for w in words]

    return by_parts


def _count(name: str, model: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name, model)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(counter(batch.column("text").to_pylist()), pa.int64())],
                ["content", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every document.

    docs needs doc_id and text; other columns are ignored.  The tokenizer is a `.model` file of
    SentencePiece or a `.json` file of Tokenizers, read by the driver and sent with the tasks; no begin,
    end or added tokens are counted.  A null text counts as empty, which has no tokens.

    cache_path is a Parquet table that this function creates or appends to.  A text's key is the digest of
    its content (null and empty alike) together with the digest of the tokenizer file, so a new tokenizer
    version never meets old counts.  Only distinct texts without a stored count are encoded.
    """
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id"), text.alias("text")).withColumn("content", F.sha2("text", 256))

    def stored() -> DataFrame:
        # Two runs at once may have added the same counts.
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
                .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))

    misses = docs.select("content", "text")
    try:
        misses = misses.join(stored(), "content", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (misses.dropDuplicates(["content"]).mapInArrow(_count(tokenizer_path, model), "content string, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_path))
    return (docs.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(stored(), "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
