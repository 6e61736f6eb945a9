"""PII detection and redaction using only built-in DataFrame functions.

Email addresses, IP addresses, card numbers and phone numbers are detected by format (see
``pii_mentions``). Their contexts are used to learn which other strings in the corpus are PII (see
``pii_patterns``). Every occurrence of those strings is tagged with the kind ``identifier``.

Texts are never truncated, and null text is treated as empty. Each input row produces one output
row, even if its id is null or duplicated. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitloom.llm.corpus import ROW_KEY, select_keyed_rows, select_keyed_texts
from visitloom.llm.pii_mentions import KINDS, find_mentions
from visitloom.llm.pii_patterns import BootstrapSettings, bootstrap_patterns
from visitloom.operators.joins import semi_join
from visitloom.storage import materialize, scratch_tables

# Each substring call scans code points from the start of the string, so chunk the text first.
_CHUNK_CHARS = 256


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start`` and exclusive ``end``).

    Offsets are in code points. Spans are sorted by start, then by kind in ``KINDS`` order.
    Spans of different known formats may overlap.
    """
    texts = select_keyed_texts(documents)
    spans = F.expr(
        "transform(nvl(spans, array()), s -> struct(s.kind, s.start, s.end))"
    )
    with_spans = texts.drop("text").join(
        _find_pii_spans(texts, settings), ROW_KEY, "left"
    )
    return with_spans.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    documents: DataFrame, settings: BootstrapSettings | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text and text without PII are left
    unchanged. If present, ``n_chars`` is recomputed for redacted rows. Other columns are preserved.
    """
    rows = select_keyed_rows(documents).join(
        _find_pii_spans(select_keyed_texts(documents), settings), ROW_KEY, "left"
    )
    has_spans = F.isnotnull("spans")
    chunks = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    rows = rows.withColumn("chunks", F.when(has_spans, chunks))
    redacted = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in documents.columns:
        length = F.length("redacted").cast(documents.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", length)
    return (
        rows.withColumn("redacted", _redact_spans(F.col("chunks"), F.col("spans")))
        .select(F.when(has_spans, redacted).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def learn_context_patterns(
    documents: DataFrame, settings: BootstrapSettings | None = None
) -> DataFrame:
    """Return accepted patterns for review: ``side``, ``phrase``, ``confidence`` and ``support``."""
    texts = select_keyed_texts(documents)
    with scratch_tables(documents.sparkSession) as materialize_temp:
        mentions = materialize_temp(find_mentions(texts))
        return materialize(
            bootstrap_patterns(
                texts, mentions, settings or BootstrapSettings(), materialize_temp
            )[0]
        )


def _redact_spans(chunks: Column, spans: Column) -> Column:
    """Rebuild a text from its chunks, replacing each of the sorted spans with a placeholder."""

    def slice_text(start: Column, end: Column) -> Column:
        first_chunk, num_chunks = (
            (chars / _CHUNK_CHARS).cast("int") for chars in (start, end - start)
        )
        enclosing_text = F.array_join(
            F.slice(chunks, first_chunk + 1, num_chunks + 2), ""
        )
        return enclosing_text.substr(start % _CHUNK_CHARS + 1, end - start)

    def redact_segment(span: Column) -> Column:
        prefix = F.when(
            span.start >= span.covered, slice_text(span.covered, span.start)
        )
        return F.concat(prefix, F.lit("["), F.upper(span.kind), F.lit("]"))

    suffix = slice_text(F.array_max(spans.end), F.size(chunks) * _CHUNK_CHARS)
    return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)


def _find_pii_spans(texts: DataFrame, settings: BootstrapSettings | None) -> DataFrame:
    """Return sorted ``spans`` for texts with PII; ``covered`` is the maximum end of prior spans."""
    with scratch_tables(texts.sparkSession) as materialize_temp:
        mentions = materialize_temp(find_mentions(texts))
        _, known_instances = bootstrap_patterns(
            texts, mentions, settings or BootstrapSettings(), materialize_temp
        )
        span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "place")
        max_prev_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return materialize(
            semi_join(mentions, known_instances, "instance")
            .withColumn("place", F.array_position(F.lit(KINDS), F.col("kind")))
            .withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
            .groupBy(*ROW_KEY)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, place, kind, end, covered))) spans"
                )
            )
        )
