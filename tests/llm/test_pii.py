"""Test PII detection against reference regexes, and identifier discovery from context patterns.

All addresses, numbers and handles are synthetic test data.
"""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.support import to_multiset, documents, make_edge_case_rows, generate_text
from visitloom.llm import queries
from visitloom.llm.pii import (
    find_personal_data,
    learn_context_patterns,
    redact_personal_data,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    doubled = [sum(divmod(2 * digit, 10)) for digit in extract_digits(value)[-2::-2]]
    return (sum(extract_digits(value)[::-2]) + sum(doubled)) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_known_format_spans(spark, rows):
    return to_multiset(
        (doc_id, tuple(tuple(span) for span in spans if span.kind in FORMATS))
        for doc_id, spans in find_personal_data(documents(spark, rows)).collect()
    )


def test_known_formats_match_reference_regexes(spark, as_if_large):
    rng = random.Random(0)
    parts = [
        "a@b.example",
        "10.0.0.0000000000255",
        "1.2.3.256",
        "4111 1111-1111 1111",
        "😀",
        "é",
    ]
    parts += ["4111111111111112", "+1 (555) 010-9999", "+30569309025904", *"@._-+ 1x\n"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(1, 14)))) for n in range(1500)]
    rows += [
        (2000, "é a@b.example, " * 30_000),
        *make_edge_case_rows("write to x@y.example"),
    ]
    assert collect_known_format_spans(spark, rows) == to_multiset(
        (n, brute_force_pii_spans(text)) for n, text in rows
    )


def test_long_character_runs_do_not_overflow(spark):
    runs = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000,
        "x@" + "a-" * 150_000,
        "a." * 150_000,
    ]
    rows = [(n, f"{run}; x@y.example") for n, run in enumerate(runs)]
    assert collect_known_format_spans(spark, rows) == to_multiset(
        (n, (("email", len(text) - 11, len(text)),)) for n, text in rows
    )


def test_context_patterns_discover_identifiers_over_two_rounds(spark):
    texts = [f"Reach me at: user{n}@mail.example" for n in range(40)]
    texts += [f"Reach me at: handle_{n}" for n in range(20)]
    texts += [f"signed by handle_{n}" for n in range(20)] + ["signed by QX-90210"]
    texts += [
        f"in the user{n}@mail.example, the rest of the day in the sun"
        for n in range(40)
    ]
    texts += [f"order number 55500{n}" for n in range(20)] + [
        "in the 20240229",
        "QX-90210 again",
    ]
    texts = [
        f"{generate_text(n, 4)} {text} {generate_text(-n, 4)}"
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, list(enumerate(texts)))

    identifiers = [
        texts[doc_id][span.start : span.end]
        for doc_id, spans in find_personal_data(docs).collect()
        for span in spans
        if span.kind == "identifier"
    ]
    assert sorted(identifiers) == sorted(
        2 * [*(f"handle_{n}" for n in range(20)), "QX-90210"]
    )

    confidence = {
        row.phrase: row.confidence for row in learn_context_patterns(docs).collect()
    }
    assert confidence["at :"] > confidence["signed by"]
    assert not {"the", "in the", "order number"} & confidence.keys()


def test_redaction_changes_only_pii_spans(spark):
    cases = [
        (1, "é 1.2.3.4@a.example,😀+1 555 010 9999", "é [EMAIL],😀[PHONE]"),
        *[(2, "10.0.0.1 up", "[IP] up")] * 2,
        (2, "version 1.2.3 is clean", "version 1.2.3 is clean"),
        (None, "4111111111111111", "[CARD]"),
        (3, None, None),
        (4, "", ""),
        (5, "é a@b.example, " * 30_000, "é [EMAIL], " * 30_000),
    ]
    gaps = [("😀\r\né " * 120)[:length] for length in range(1, 600)]
    cases += [
        (6, f"{gap}a@b.example{gap}10.0.0.1", f"{gap}[EMAIL]{gap}[IP]") for gap in gaps
    ]
    cases += [(7, f"10.0.0.1{gap}", f"[IP]{gap}") for gap in gaps]

    def make_corpus_df(text_index):
        docs = documents(spark, [(case[0], case[text_index]) for case in cases])
        return docs.withColumn("n_chars", F.length("text").cast("long"))

    redacted_df = redact_personal_data(make_corpus_df(1))
    assert redacted_df.dtypes == make_corpus_df(2).dtypes and to_multiset(
        redacted_df
    ) == to_multiset(make_corpus_df(2))


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_known_format_spans(spark, sample):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, sample).collect()
    }
    for document in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        spans, row = brute_force_pii_spans(document["text"]), results_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in FORMATS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not results_by_id
