"""Queries that run each operator on a full corpus table with production settings.

The corpus directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Large outputs are hashed so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.llm import bpe
from visitloom.llm.corpus import read_table
from visitloom.llm.embedding_dedup import find_embedding_duplicates
from visitloom.llm.exact_dedup import find_exact_duplicates
from visitloom.llm.html_extraction import extract_main_text
from visitloom.llm.jaccard_join import find_near_duplicates
from visitloom.llm.line_dedup import remove_repeated_lines
from visitloom.llm.packing import tokenize_and_split, pack_pieces
from visitloom.llm.pii import find_personal_data
from visitloom.llm.pii_mentions import CANDIDATE_KIND, KINDS
from visitloom.llm.quality import fit_quality_model, grade_documents, grades_from_labels
from visitloom.llm.substring_dedup import remove_repeated_substrings
from visitloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    vocabulary = Vocabulary.from_tokenizer_json(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    pieces = tokenize_and_split(read_table(spark, corpus_dir, "documents"), vocabulary)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_round_trips(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    )
    return bpe.encode(read_table(spark, corpus_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_substring_removals(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal statistics for each document."""
    return remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the known-format spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    known_format_spans = F.filter("spans", lambda span: span.kind != CANDIDATE_KIND)
    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in KINDS
            if kind != CANDIDATE_KIND
        ),
        F.sha2(serialize_spans(known_format_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train on the labels and predict each document's expected grade and clean probability."""
    documents = read_table(spark, corpus_dir, "documents")
    ratings = grades_from_labels(read_table(spark, corpus_dir, "labels"))
    return grade_documents(documents, fit_quality_model(documents, ratings))


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    documents = read_table(spark, corpus_dir, "documents")
    return find_exact_duplicates(documents, keep="largest", ignore_ascii_case=True)


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's component and link count at a 0.98 cosine threshold within its label."""
    return find_embedding_duplicates(read_table(spark, corpus_dir, "embeddings"))


def texts_without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen lines of any length from each document, preserving blank lines."""
    deduplicated = remove_repeated_lines(
        read_table(spark, corpus_dir, "documents"), min_lines=1
    )
    return deduplicated.drop("removed_lines")
