"""From raw documents to piece ids: filter, deduplicate, decontaminate, encode.

Each stage is a function of (spark, docs, tables_dir). Its result is written as
Parquet and reread as the next one's input, so a stage is computed once, whatever
executors are lost later. Every run starts from the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.llm import contamination, exact_copies, near_copies, sentence_pieces, toxicity
from erario.llm.common import written
from erario.llm.jobs import PIECE_BPE, tokenizer_file
from erario.sources.tables import read


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not flag. It learns from every labelled class alike."""
    model = toxicity.fit(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return contamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of the documents that are left."""
    return sentence_pieces.encode_and_decode(docs, tokenizer_file(PIECE_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_contaminated),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
