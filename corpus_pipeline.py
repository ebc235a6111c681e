"""The corpus pipeline: from raw documents to a mixed, cleaned and encoded training corpus.

Every stage takes the session, the documents that the stage before kept, and
the folder of the input tables.  All but the last return documents with the
columns they got.  ``run`` writes the result of each stage as a table below
the shared checkpoint folder and hands that to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm.jobs import sentence_piece_model
from watchfloor.llm.mixing import mix_sources
from watchfloor.llm.near_duplicates import near_duplicate_groups
from watchfloor.llm.private_data import find_private_data
from watchfloor.llm.quality_rules import apply_quality_rules
from watchfloor.llm.sentence_pieces import encode_documents
from watchfloor.llm.session import prepare, table
from watchfloor.session import stored


def _with_text(rows: DataFrame, text: str, like: DataFrame) -> DataFrame:
    """The documents in ``row`` with a new text, and their length to match."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in like.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as a struct ``row``, with a key that only repeated rows share."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text", "source").alias("key"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole."""
    prepare(spark)
    return _with_text(apply_quality_rules(docs).where("kept"), "clean_text", docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; repeated rows count as copies."""
    prepare(spark)
    docs = _keyed(docs)
    groups = near_duplicate_groups(docs.select(F.col("key").alias("doc_id"), "row.text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    return docs.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of all personal data and credentials."""
    prepare(spark)
    return _with_text(find_private_data(docs), "redacted", docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents such that every source gets its share of words."""
    prepare(spark)
    docs = _keyed(docs)
    mixed = mix_sources(docs.select(F.col("key").alias("doc_id"), "row.text", "row.source"))
    copies = mixed.where("taken > 0").groupBy(F.col("doc_id").alias("key")).agg(
        F.sum(F.expr("taken div size")).cast("int").alias("copies")
    )
    taken = docs.join(copies, "key").dropDuplicates(["key"])
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    prepare(spark)
    encoded = encode_documents(docs, sentence_piece_model())
    return encoded.select("row.doc_id", "row.source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("personal data", redact_private_data),
    ("mixing sources", mix_to_targets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
