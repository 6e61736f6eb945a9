"""Test that each pipeline stage processes the previous stage's output. All texts are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, generate_text, table


def write_corpus(spark, corpus_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = table(
        spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return docs.dtypes


def test_each_stage_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(60)} | {
        60: generate_text(60, 20_000),
        None: generate_text(61, 150),
    }
    low_quality = {
        100 + n: generate_text(n, 150).replace(" ", "$$$ ") for n in range(30)
    } | {130: None, 131: ""}
    near_duplicate = {200: clean[1] + " ba"}
    with_pii = {201: generate_text(201, 150) + " to a@b.example"}
    rows = [
        *(clean | low_quality | near_duplicate | with_pii).items(),
        (-1, clean[0]),
        (2, clean[2]),
    ]
    labels = [(n, 1, 0) for n in range(40)] + [(100 + n, 0, None) for n in range(20)]
    input_dtypes = write_corpus(spark, tmp_path, rows, [*labels, (None, None, None)])

    pieces = corpus_pipeline.run(spark, str(tmp_path), target=str(tmp_path)).collect()

    def read_stage_output(stage):
        stage_df = spark.read.parquet(f"{tmp_path}/corpus/{stage}")
        assert stage_df.dtypes == input_dtypes
        return sorted(map(tuple, stage_df.select("doc_id", "text").collect()), key=str)

    redacted = {201: with_pii[201].replace("a@b.example", "[EMAIL]")}
    high_quality_rows = [row for row in rows if row[0] not in low_quality]
    assert read_stage_output("quality_classifier") == sorted(high_quality_rows, key=str)
    assert read_stage_output("exact_dedup") == sorted(
        (clean | near_duplicate | with_pii).items(), key=str
    )
    assert read_stage_output("ngram_jaccard_join") == sorted(
        (clean | with_pii).items(), key=str
    )
    assert read_stage_output("pii") == sorted((clean | redacted).items(), key=str)
    assert {piece.doc_id for piece in pieces} == (clean | redacted).keys()
    assert all(
        len(piece.ids) == 4 * piece.length <= 4 * (2048 - piece.offset)
        for piece in pieces
    )


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
