"""Joins of a large table with a key set that is usually small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from areatiers.sources.stored import fresh_dir, store


def join_small_side(big: DataFrame, keys: DataFrame, on: list[str] | Column, how: str) -> DataFrame:
    """Join ``big`` with ``keys``, which is computed once and stored first.

    Spark then knows its size in bytes: it broadcasts ``keys`` within the session's limit,
    so ``big`` is not shuffled, and shuffles both sides beyond it.
    """
    return big.join(store(keys, fresh_dir(keys.sparkSession, "keys")), on, how)
