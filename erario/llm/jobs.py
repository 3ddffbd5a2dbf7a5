"""The text operators over the given tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import (
    contamination, exact_copies, likelihood, main_text, near_copies, nearest, sentence_pieces, source_audit, token_counts, token_files, toxicity,
    vector_codes,
)
from erario.llm.common import shared_folder
from erario.sources.tables import read

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(id_fold(4) == 2, F.lit(False))
    model = toxicity.fit(docs, read(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies.copy_groups(read(spark, tables_dir, "documents"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contamination.contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_copies.near_copy_classes(read(spark, tables_dir, "documents"))


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into flat id files and read their digests back."""
    docs = read(spark, tables_dir, "documents")
    manifest = token_files.write_token_files(docs, tokenizer_file(BYTE_BPE), shared_folder(docs, "token-ids"), END_ID)
    return token_files.digest_token_files(manifest)


def encode_sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    return sentence_pieces.encode_and_decode(read(spark, tables_dir, "documents"), tokenizer_file(PIECE_BPE))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read(spark, tables_dir, "pages"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; fold 0 of 10 is held out from learning."""
    held_out = F.coalesce(id_fold(10) == 0, F.lit(False))
    return likelihood.score_documents(read(spark, tables_dir, "documents"), held_out)


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by exact inner product."""
    return nearest.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms that set them apart."""
    return source_audit.source_divergence(read(spark, tables_dir, "documents"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding and its error, with the digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read(spark, tables_dir, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
