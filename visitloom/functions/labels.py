"""Generic column expressions for parsing, categorizing and formatting text labels."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal with optional surrounding spaces. Possessive quantifiers prevent backtracking.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++(?:[.][0-9]++)?|[.][0-9]++) *+\z"

# The Unicode blocks from Basic Latin to Latin Extended-B, plus Latin Extended Additional.
_LATIN_CODE_POINTS = (*range(0x0250), *range(0x1E00, 0x1F00))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first case whose condition is true, or ``default`` if none is."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def text_flag(condition: Column) -> Column:
    """Format a condition as ``'TRUE'`` or ``'FALSE'``, treating null as ``'FALSE'``."""
    return F.when(condition, "TRUE").otherwise("FALSE")


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains any term (case-sensitive). Supports Parquet pushdown."""
    return reduce(or_, (text.contains(term) for term in terms), F.lit(False))


def recode(
    label: Column, groups: Mapping[str, Sequence[str]], default: str | None
) -> Column:
    """Map a label to the name of its group, or to ``default`` if no group contains it."""
    return first_match(
        ((label.isin(*members), name) for name, members in groups.items()), default
    )


def band(
    number: Column, lower_bounds: Mapping[str, float], default: str | None
) -> Column:
    """Bucket a number by inclusive lower bounds, returning the band's label or ``default``."""
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_match(
        ((number >= lower_bounds[label], label) for label in labels_desc), default
    )


def coalesce_placeholders(
    primary: Column, placeholders: Sequence[str], fallback: Column, default: str
) -> Column:
    """Coalesce the primary, fallback and default, skipping placeholders in ``primary`` only."""
    return F.coalesce(
        F.when(~primary.isin(*placeholders), primary), fallback, F.lit(default)
    )


def to_number(text: Column, strict: bool = False) -> Column:
    """Parse a plain decimal as a double. Invalid text returns null, or raises if ``strict``.

    A plain cast would also accept ``'NaN'``, ``'inf'`` and ``'3d'`` as numbers.
    """
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if strict:
        return number.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit("not a number: "), text))
        )
    return number


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def normalize_alphanumeric(text: Column) -> Column:
    """Remove non-alphanumeric characters, then uppercase Latin letters and strip their accents."""
    latin = "".join(
        letter for letter in map(chr, _LATIN_CODE_POINTS) if letter.isalpha()
    )
    normalized = "".join(
        unicodedata.normalize("NFD", letter).upper()[0] for letter in latin
    )
    return F.translate(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""), latin, normalized)


def normalize_label(label: Column, spellings: Iterable[str]) -> Column:
    """Map a label to its canonical spelling, if any, ignoring ASCII case and trailing spaces."""
    to_upper = str.maketrans(ascii_lowercase, ascii_uppercase)
    canonical = {spelling.translate(to_upper): spelling for spelling in spellings}
    if not canonical:
        return label
    lookup = F.map_from_arrays(F.lit(list(canonical)), F.lit(list(canonical.values())))
    normalized = F.coalesce(
        F.try_element_at(lookup, ascii_upper(F.rtrim(label))), label
    )
    return F.when(label.isin(*canonical.values()), label).otherwise(normalized)


def normalize_term_case(text: Column, terms: Iterable[str]) -> Column:
    """Rewrite every occurrence of a term to match its ASCII case in ``terms``."""
    for term in terms:
        text = F.regexp_replace(text, f"(?i){re.escape(term)}", re.escape(term))
    return text


def safe_folder_name(label: Column) -> Column:
    """Build a readable, filesystem-safe name that is unique to each label, including null."""
    slug = F.substring(F.regexp_replace(label, "[^A-Za-z0-9]+", "_"), 1, 60)
    fingerprint = F.hex(F.xxhash64(label))
    return F.coalesce(F.concat(slug, F.lit("-"), fingerprint), F.lit("none"))
