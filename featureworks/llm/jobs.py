"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.decontaminate import contained_items
from featureworks.llm.language_model import score_texts
from featureworks.llm.language_network import identify_languages
from featureworks.llm.line_rules import clean_lines
from featureworks.llm.near_dedup import near_duplicates
from featureworks.llm.quality_lines import score_quality
from featureworks.llm.repeated_passages import repeated_passages
from featureworks.llm.sentencepiece_codec import encode_documents
from featureworks.llm.surrogates import replace_personal_data
from featureworks.llm.tables import read
from featureworks.llm.token_alignment import align_tokens
from featureworks.llm.token_counts import count_tokens
from featureworks.llm.web_archives import read_archives, write_archives
from featureworks.llm.whitening import whiten
from featureworks.session import work_path


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The key of surrogates: SURROGATE_KEY, or a new random one, which nobody can repeat."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return (near_duplicates(read(spark, folder, "documents"), shingle_words=3, percent=85)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted through a digest cache that this run starts."""
    return count_tokens(read(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"),
                        work_path(spark, "token-counts"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the check that they decode to its text."""
    return encode_documents(read(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that name one."""
    return identify_languages(read(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models of the corpus."""
    return score_texts(read(spark, folder, "documents"))


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(read(spark, folder, "documents"))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether line-first cleaning keeps it."""
    return clean_lines(read(spark, folder, "documents")).drop("clean_text")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of all documents with personal data replaced by surrogates."""
    return replace_personal_data(read(spark, folder, "documents").select("doc_id", "text"), surrogate_key())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold, read back from them."""
    archives = work_path(spark, "web-archives")
    return (read_archives(write_archives(read(spark, folder, "pages"), archives), archives, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component (up to 32): the whitened entry and what describes its component.

    A deviation beyond the range of long is null; whiten() has it in full.
    """
    return (whiten(read(spark, folder, "embeddings"))
            .select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "explained",
                    "identity_error", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get("explained", F.col("place")).alias("explained"), "identity_error"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary overlap in every document."""
    return align_tokens(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"),
                        tokenizer("piece_bpe_32k.model"))
