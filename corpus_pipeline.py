"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input schema. Null texts are treated as empty and filtered out in the
first stage. Null and duplicate ids are allowed, duplicate rows are deduplicated in the second
stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.llm.corpus import read_table
from visitloom.llm.exact_dedup import drop_exact_duplicates
from visitloom.llm.jaccard_join import drop_near_duplicates
from visitloom.llm.packing import tokenize_and_split, pack_pieces
from visitloom.llm.pii import redact_personal_data
from visitloom.llm.quality import (
    fit_quality_model,
    grades_from_labels,
    select_documents,
)
from visitloom.llm.queries import TOKENIZER_FILE
from visitloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from visitloom.storage import output_folder
from visitloom.storage.files import escape_glob


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the corpus labels and keep the documents it classifies as clean."""
    ratings = grades_from_labels(read_table(spark, sf_dir, "labels"))
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), ratings)
    return select_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest", ignore_ascii_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into 2,048-token sequences."""
    pieces = tokenize_and_split(
        docs, Vocabulary.from_tokenizer_json(resolve_tokenizer_path(TOKENIZER_FILE))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("pii", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to ``<target>/corpus/<stage>``, which must not exist yet, and
    read back. Without a target, output goes to a new directory under the session's shared
    checkpoint directory.
    """
    output_dir = output_folder(spark, target, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            escape_glob(f"{output_dir}/{name}")
        )
    return docs
