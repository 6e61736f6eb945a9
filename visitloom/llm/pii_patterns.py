"""Learn context patterns that indicate PII by bootstrapping from known formats.

Based on Snowball (Agichtein and Gravano, 2000). A pattern is the one or two tokens on one side of
a mention. Patterns and the distinct values they match form a bipartite graph, seeded with values
of known formats. Each iteration accepts the patterns that mostly match known values and adds their
other values to the known set, each with the confidence of its best pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.pii_mentions import CANDIDATE_KIND, tokenize
from visitloom.operators.joins import broadcast_if_small
from visitloom.storage import Keep

_PATTERN_KEY = ["side", "phrase"]
# Unknown values may still be PII, so they are down-weighted as evidence against a pattern.
_UNKNOWN_WEIGHT = 0.25

_MENTION_PATTERNS = """stack(4,
    'before', get(before, 0), 'before', concat(get(before, 1), ' ', get(before, 0)),
    'after', get(after, 0), 'after', concat(get(after, 0), ' ', get(after, 1))
) as (side, phrase)"""


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for accepting a context pattern.

    Attributes:
        min_support: Minimum number of distinct known values the pattern must match.
        min_confidence: Minimum product of its selectivity (the fraction of occurrences adjacent
            to a mention) and the confidence-weighted fraction of its values that are known.
    """

    min_support: int = 5
    min_confidence: float = 0.6


def bootstrap_patterns(
    texts: DataFrame,
    mentions: DataFrame,
    settings: BootstrapSettings,
    materialize_temp: Keep,
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and the known instances, each with a ``confidence``.

    Iterates until no new pattern is accepted. Scores are never updated, so a pattern cannot be
    reinforced by values it discovered, and confidence decreases with distance from the seeds.
    """
    edges = mentions.selectExpr("instance", _MENTION_PATTERNS).filter(
        "phrase is not null"
    )
    edges = edges.groupBy(*_PATTERN_KEY, "instance").count()
    edges = materialize_temp(
        edges.join(
            _find_selective_patterns(texts, edges, settings, materialize_temp),
            _PATTERN_KEY,
        )
    )

    seeds = (
        mentions.filter(F.col("kind") != CANDIDATE_KIND).select("instance").distinct()
    )
    known_instances = seeds.withColumn("confidence", F.lit(1.0))
    patterns = edges.selectExpr(
        *_PATTERN_KEY, "0d as confidence", "0L as support"
    ).limit(0)
    total_weight = (
        f"count(confidence) + {_UNKNOWN_WEIGHT}d * count_if(confidence is null) + 1"
    )
    while True:
        new_patterns = materialize_temp(
            edges.join(patterns, _PATTERN_KEY, "left_anti")
            .join(known_instances, "instance", "left")
            .groupBy(*_PATTERN_KEY)
            .agg(
                F.expr(
                    f"max(selectivity) * sum(confidence) / ({total_weight}) as confidence"
                ),
                F.count("confidence").alias("support"),
            )
            .filter(F.col("support") >= settings.min_support)
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        if new_patterns.isEmpty():
            return patterns, known_instances
        new_instances = edges.join(new_patterns, _PATTERN_KEY).join(
            known_instances, "instance", "left_anti"
        )
        new_instances = new_instances.groupBy("instance").agg(
            F.max("confidence").alias("confidence")
        )
        patterns = materialize_temp(patterns.unionByName(new_patterns))
        known_instances = materialize_temp(known_instances.unionByName(new_instances))


def _find_selective_patterns(
    texts: DataFrame,
    edges: DataFrame,
    settings: BootstrapSettings,
    materialize_temp: Keep,
) -> DataFrame:
    """Return candidate patterns with the fraction of their occurrences adjacent to a mention.

    Phrase frequencies are counted over the whole corpus. This filters out phrases such as "the",
    which precedes many addresses but far more ordinary words.
    """
    candidates = materialize_temp(
        edges.groupBy(*_PATTERN_KEY)
        .agg(F.sum("count").alias("mentions"), F.count("*").alias("instances"))
        .filter(F.col("instances") >= settings.min_support)
        .withColumn("words", F.split("phrase", " "))
        .selectExpr(
            *_PATTERN_KEY, "mentions", "xxhash64(words[0], get(words, 1)) as key"
        )
    )
    phrase_counts = (
        texts.select(tokenize(F.col("text")).alias("words"))
        .selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) as (word, next)"
        )
        .selectExpr(
            "stack(2, xxhash64(word), nvl2(next, xxhash64(word, next), null)) as key"
        )
        .join(broadcast_if_small(candidates.select("key")), "key", "left_semi")
        .groupBy("key")
        .agg(F.count("*").alias("uses"))
    )
    return (
        candidates.join(phrase_counts, "key")
        .selectExpr(*_PATTERN_KEY, "least(mentions / uses, 1d) as selectivity")
        .filter(F.col("selectivity") >= settings.min_confidence)
    )
