"""From raw documents to token ids: quality, near-duplicates, benchmarks, personal data, tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame.  All but the last return the columns of
documents, for the documents that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.decontaminate import drop_contaminated
from featureworks.llm.jobs import surrogate_key, tokenizer
from featureworks.llm.near_dedup import drop_near_duplicates
from featureworks.llm.quality_lines import keep_good
from featureworks.llm.sentencepiece_codec import encode_documents
from featureworks.llm.surrogates import replace_personal_data
from featureworks.llm.tables import read, staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines the classifier, fitted on the folder's labels, finds good."""
    return keep_good(docs, read(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data; n_chars follows the new text."""
    return replace_personal_data(docs, surrogate_key()).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_documents(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", private_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each starts from its predecessor's stored table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
