"""Runnable document jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm.fingerprints import fingerprint_documents
from watchfloor.llm.html_text import extract_main_text
from watchfloor.llm.mixing import mix_sources
from watchfloor.llm.near_duplicates import near_duplicate_groups
from watchfloor.llm.private_data import find_private_data
from watchfloor.llm.quality_rules import apply_quality_rules
from watchfloor.llm.sentence_pieces import decode_documents, encode_documents
from watchfloor.llm.session import table
from watchfloor.llm.sharding import shard_by_bytes
from watchfloor.llm.simhash import near_copies_by_simhash
from watchfloor.llm.token_counts import count_tokens
from watchfloor.llm.toxicity import score_toxicity


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, root, "pages"))


def sentence_piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in a folder that defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sentence_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    proto = sentence_piece_model(tokenizer_dir)
    decoded = decode_documents(encode_documents(table(spark, root, "documents").select("doc_id", "text"), proto), proto)
    return decoded.select(
        "row.doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("round_trip"),
    )


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprint_documents(table(spark, root, "documents"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and credentials in every document."""
    found = find_private_data(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards with nearly the same number of bytes."""
    placed = shard_by_bytes(table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from every document."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicate_groups(table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; the folder of the tokenizer defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(table(spark, root, "documents"), file.read())


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = apply_quality_rules(table(spark, root, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    return score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def simhash_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash and the group of documents close to it."""
    return near_copies_by_simhash(table(spark, root, "documents"))
