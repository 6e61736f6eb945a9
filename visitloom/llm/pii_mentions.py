"""Regex-based detection of known PII formats and candidate identifiers.

Each mention has a ``kind``, ``start`` and ``end`` offsets in code points, a hash of its value
(``instance``), and the context tokens ``before`` and ``after`` it. The raw value is not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitloom.llm.corpus import ROW_KEY

CANDIDATE_KIND = "identifier"

# Maps each kind to (required character, regex). Possessive quantifiers and lookbehinds do not
# change the matches, but keep matching linear-time and avoid stack overflows on very long runs.
_FORMATS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
    # Grouped digits, or a single token containing a digit, an at sign or an underscore.
    CANDIDATE_KIND: (
        "",
        r"(?<![\p{L}\w@./%-])(?:\(?[0-9](?:[ ().-]{0,2}[0-9])++(?![\p{L}\w@])"
        r"|(?=[\p{L}./%-]*+[0-9@_])[\p{L}\w@]++(?:[./%-]++[\p{L}\w@]++)*+)",
    ),
}
KINDS = list(_FORMATS)

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_PASSES_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, term) -> total + term - if(term > 9, 9, 0)
) % 10 = 0"""
_IS_VALID = f"""case kind
    when 'ip' then forall(split(value, '[.]'), part -> nvl(try_cast(part as int) <= 255, false))
    when 'card' then length({_DIGITS}) between 14 and 19 and {_PASSES_LUHN}
    when 'phone' then length({_DIGITS}) between 10 and 15
    when '{CANDIDATE_KIND}' then length(value) >= 6
    else true
end"""

# End offset of each match: a prefix sum of gap and match lengths, computed by recursive doubling.
_MATCH_END_OFFSETS = """aggregate(
    sequence(0, int(log2(size(matches)))),
    transform(matches, (value, i) -> length(gaps[i]) + length(value)),
    (sums, level) -> transform(sums, (s, i) -> s + nvl(get(sums, i - shiftleft(1, level)), 0))
)"""
_CONTEXT_CHARS = 80


def tokenize(text: Column) -> Column:
    """Split text into lowercase words and individual punctuation marks or symbols."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++|\S"), 0)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return valid matches of known formats, plus candidates that do not overlap any of them."""
    text = F.col("text")

    def extract_matches(kind: str, required_char: str, pattern: str) -> Column:
        matches = F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("matches"),
            F.split(text, pattern).alias("gaps"),
        )
        return F.when(text.contains(required_char) & text.rlike(pattern), matches)

    matches_with_context = F.expr(
        f"""transform({_MATCH_END_OFFSETS}, (end, i) -> struct(
            matches[i] as value, end,
            right(gaps[i], {_CONTEXT_CHARS}) as lead, left(gaps[i + 1], {_CONTEXT_CHARS}) as trail
        ))"""
    )
    matches_by_kind = F.array(
        *(extract_matches(kind, *spec) for kind, spec in _FORMATS.items())
    )
    mentions = (
        texts.filter(text.rlike("[0-9@_]"))
        .select(*ROW_KEY, F.inline(F.array_compact(matches_by_kind)))
        .select(*ROW_KEY, "kind", F.inline(matches_with_context))
        .filter(_IS_VALID)
        .select(
            *ROW_KEY,
            "kind",
            F.expr("end - length(value) as start"),
            "end",
            F.xxhash64(F.lower("value")).alias("instance"),
            F.slice(F.reverse(tokenize(F.col("lead"))), 1, 2).alias("before"),
            F.slice(tokenize(F.col("trail")), 1, 2).alias("after"),
        )
        .distinct()
    )

    is_known = F.col("kind") != CANDIDATE_KIND
    doc_window = Window.partitionBy(*ROW_KEY)
    last_end = F.max(F.when(is_known, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_known, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (last_end > F.col("start")) | (next_start < F.col("end"))
    should_keep = is_known | ~F.coalesce(overlaps, F.lit(False))
    return mentions.withColumn("stays", should_keep).filter("stays").drop("stays")
