"""Product quality predicates and ranks.

A product row passes a threshold when, on that one row, it is warranted
(``product_tier`` 1) and both powers reach the threshold's minimums.  Nulls satisfy
nothing: a null comparison is unknown, which a filter drops and a ``when`` skips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, Threshold, TierRules


def passes(threshold: Threshold) -> Column:
    """True when the row is warranted and both powers reach the threshold's minimums."""
    return (
        (F.col("product_tier") == 1)
        & (F.col("product_max_power") >= threshold.max_power)
        & (F.col("product_min_power") >= threshold.min_power)
    )


def in_scope(scope: str, rules: TierRules = DEFAULT_RULES) -> Column:
    """Rows of one model scope; the 'All' scope takes every row, null codes included."""
    code = rules.scope_codes[scope]
    return F.lit(True) if code is None else (F.col("product_model") == code)


def product_rank(rules: TierRules = DEFAULT_RULES) -> Column:
    """2 when the row passes the upper threshold, 1 the lower only, else 0."""
    return (
        F.when(passes(rules.upper), F.lit(2))
        .when(passes(rules.lower), F.lit(1))
        .otherwise(F.lit(0))
    )


def scoped_rank(scope: str, rank: Column, rules: TierRules = DEFAULT_RULES) -> Column:
    """The row's rank within ``scope``: its rank when in scope, else 0."""
    code = rules.scope_codes[scope]
    if code is None:
        return rank
    return F.when(F.col("product_model") == code, rank).otherwise(F.lit(0))
