"""Helpers for building small test corpora and computing brute-force reference results."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

# Column names the operators use internally, which may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    """row ordinal tag digest node keys kept spans lines length ids start end score
    count run sha member block position characters redacted serial""".split()
)


def with_conflicting_columns(rows):
    return rows.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def table(spark, rows, **column_types):
    columns = list(zip(*rows)) or [[] for _ in column_types]
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(column_types.items(), columns)
    }
    return spark.createDataFrame(pa.table(arrays))


def documents(spark, rows):
    """Build a DataFrame from (id, text) rows, adding columns that collide with internal names."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def generate_text(seed, num_words):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka lé mi no pu ra se ti vo zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(text):
    """Return rows covering null and empty texts, null, extreme and duplicate ids, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n "),
        (None, None),
        (None, text),
        (9004, text),
        (9004, text),
        (9004, "another text under the same id"),
        (-(2**63), "😀 smallest id"),
        (2**63 - 1, "\x00 largest id"),
    ]


def collect_in_corpus_order(keyed_df):
    """Collect the distinct (id, text) rows of a ``select_keyed_texts`` result in corpus order."""
    return [
        (row.doc_id, row.text)
        for row in keyed_df.distinct().orderBy("ordinal", "tag").collect()
    ]


def to_multiset(rows):
    """Convert rows or a DataFrame to a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(statement, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).fetchall()


def compute_link_summary(ids, is_linked):
    """Return each row's id, its degree, and the smallest id in its connected component."""
    nodes = range(len(ids))
    neighbours = [[j for j in nodes if i != j and is_linked(i, j)] for i in nodes]
    summary = []
    for node in nodes:
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        component_id = min(
            (ids[member] for member in visited if ids[member] is not None), default=None
        )
        summary.append((ids[node], len(neighbours[node]), component_id))
    return summary
