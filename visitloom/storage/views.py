"""Non-materialized catalog views, recomputed from their sources on every read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent catalog view that is visible to other sessions.

    The catalog stores the SQL text, so source files are listed again on every read. Falls back to
    a temporary view only if the query references session-scoped sources, such as DataFrames.
    """
    view = ".".join(map(quoted, name.split(".")))
    try:
        spark.sql(f"create or replace view {view} as {query}")
    except AnalysisException as error:
        if error.getCondition() != "INVALID_TEMP_OBJ_REFERENCE":
            raise
        spark.sql(f"create or replace temporary view {view} as {query}")
    else:
        # A temporary view with the same name would shadow the persistent one.
        spark.catalog.dropTempView(name)
