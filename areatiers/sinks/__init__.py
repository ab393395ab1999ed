"""Report outputs: one national CSV file, one CSV folder per state, or a stored table.

Every report sink replaces earlier output at its path, never appends to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from areatiers.sources.states import state_dimension
from areatiers.sources.stored import DEFAULT_FORMAT


def with_state_names(report: DataFrame) -> DataFrame:
    """``report`` with the official ``StateName`` of each area's first two digits, unless it has one."""
    if "StateName" in report.columns:
        return report
    names = state_dimension(report.sparkSession).select(F.col("STATEFP20").alias("_state"), F.col("state_name").alias("StateName"))
    named = report.join(F.broadcast(names), F.substring("GEOID", 1, 2) == F.col("_state"), "left")
    return named.select("GEOID", "StateName", *[c for c in report.columns if c != "GEOID"])


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> str:
    """Store ``df`` as a table carrying its schema, replacing any earlier table."""
    df.write.format(fmt).mode("overwrite").save(path)
    return path
