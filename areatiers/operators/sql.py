"""Spark SQL over named DataFrames, with bound parameters.

Values are passed as named parameters (``:name``), never pasted into the SQL text, and
view names are checked, so a state code or model code cannot change the statement.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], text: str,
                   args: dict[str, object] | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` with bound ``args``."""
    for name, df in views.items():
        if not _NAME.match(name):
            raise ValueError(f"invalid view name {name!r}")
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
