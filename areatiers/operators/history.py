"""Rows over time and across levels: current customer rows, moves, cutoffs, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.config import (
    CHILD_LEVEL, DEFAULT_RULES, LEVELS, PRODUCT_REPORT_COLUMNS, TIERS, TierRules, count_columns, scope_suffix,
)
from areatiers.functions.geography import area, state_of
from areatiers.functions.quality import passes, scoped_rank
from areatiers.functions.text import ascii_digits
from areatiers.functions.time import utc_instant
from areatiers.operators.audits import _level_keys
from areatiers.operators.tiers import WEIGHT, customer_weights

CUSTOMER_ORDER = ("updated_at", "GEOID", "customer_flag", "latitude", "longitude", "address")


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """One row per non-null customer id: its latest by update time.

    Ties go to the greatest GEOID, then flag, latitude, longitude and address, nulls
    lowest.  The pick is a ``max`` over a struct ordered that way (Spark orders a null
    field first), an aggregate that combines map-side and gives the same row whatever
    order rows arrive in.
    """
    cols = [c for c in customers.columns if c != "customer_id"]
    order = [c for c in CUSTOMER_ORDER if c in cols] + [c for c in cols if c not in CUSTOMER_ORDER]
    latest = (customers.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.max(F.struct(*order)).alias("_r")))
    return latest.select("customer_id", *[F.col(f"_r.{c}").alias(c) for c in customers.columns if c != "customer_id"])


def customer_moves(customers: DataFrame) -> DataFrame:
    """Customer ids whose rows carry two or more distinct GEOIDs: first and latest location."""
    micros = F.unix_micros("updated_at")
    per_id = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("GEOID").alias("_geoids"),
             F.max(F.struct((-micros).alias("t"), F.col("GEOID").alias("g"))).alias("_first"),
             F.max(F.struct(micros.alias("t"), F.col("GEOID").alias("g"))).alias("_latest"))
        .where(F.col("_geoids") >= 2)
    )
    first, latest = F.col("_first.g"), F.col("_latest.g")
    return per_id.select(
        "customer_id", first.alias("first_geoid"), latest.alias("latest_geoid"),
        (F.col("_geoids") - 1).cast("bigint").alias("moves"),
        (state_of(first) != state_of(latest)).alias("state_changed"),
    )


def hierarchy_consistency(baselines: DataFrame) -> DataFrame:
    """Each area's population against the sum over child-level rows under it.

    Child rows are matched to parents by prefix.  A parent key may be malformed (any
    length), so each child is keyed once per distinct parent key length at the parent
    level (a handful) and matched on (level, length, prefix) with an equi-join.
    """
    pop = F.when(ascii_digits("Population"), F.col("Population").try_cast("bigint"))
    parents = (baselines.where(F.col("level").isin(*CHILD_LEVEL))
               .groupBy("level", "GEOID").agg(F.max(pop).alias("population"))
               .withColumn("_len", F.length("GEOID")))
    child_of = F.create_map(*[x for p, c in CHILD_LEVEL.items() for x in (F.lit(c), F.lit(p))])
    lengths = parents.select(F.col("level").alias("_parent"), "_len").distinct()
    children = (baselines.where(F.col("level").isin(*CHILD_LEVEL.values()))
                .select(child_of[F.col("level")].alias("_parent"), F.col("GEOID").alias("_child"),
                        pop.alias("_pop")))
    # Keys have few lengths, and the four levels would make hot join keys.
    keyed = children.join(F.broadcast(lengths), "_parent").select(
        "_parent", "_len", F.expr("substring(_child, 1, _len)").alias("_prefix"), "_pop",
        F.length("_child").alias("_clen"),
    ).where(F.col("_clen") >= F.col("_len"))
    sums = keyed.groupBy("_parent", "_len", "_prefix").agg(
        F.count(F.lit(1)).alias("children"), F.sum("_pop").alias("children_population")
    )
    joined = parents.join(
        sums,
        (parents["level"] == sums["_parent"]) & (parents["_len"] == sums["_len"]) & (parents["GEOID"] == sums["_prefix"]),
        "left",
    )
    return joined.select(
        "level", "GEOID", "population",
        F.coalesce(F.col("children"), F.lit(0)).cast("bigint").alias("children"),
        F.coalesce(F.col("children_population"), F.lit(0)).cast("bigint").alias("children_population"),
    )


def report_coverage(customers: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per level: customer rows, those whose area has a base row, and the report's total.

    Customers are first counted per GEOID, so the per-level join runs on a table the
    size of the set of distinct GEOIDs; base rows are counted per area so a repeated
    base row multiplies its area's customers, as in the report.
    """
    per_geoid = customers.groupBy("GEOID").agg(F.count("customer_id").alias("_n"))
    keyed = _level_keys(per_geoid, ["_n"])
    copies = baselines.groupBy("level", F.col("GEOID").alias("area")).agg(F.count(F.lit(1)).alias("_copies"))
    joined = keyed.join(copies, ["level", "area"], "left")
    stats = joined.groupBy("level").agg(
        F.sum("_n").alias("customers"),
        F.sum(F.when(F.col("_copies").isNotNull(), F.col("_n")).otherwise(0)).alias("covered"),
        F.sum(F.col("_n") * F.coalesce(F.col("_copies"), F.lit(0))).alias("reported"),
    )
    levels = customers.sparkSession.createDataFrame([(level,) for level in LEVELS], "level string")
    stats = levels.join(stats, "level", "left")
    return stats.select("level", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("customers", "covered", "reported")])


def ranks_at_cutoffs(products: DataFrame, cutoffs: dict[str, Column],
                     rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per customer id, the rank per scope counting only rows meeting each cutoff condition.

    Columns ``rank_<scope>_<name>``; one pass and one shuffle for all cutoffs.
    """
    rank = F.when(passes(rules.upper), F.lit(2)).otherwise(F.lit(1))
    return (
        products.where(F.col("customer_id").isNotNull() & passes(rules.lower))
        .groupBy("customer_id")
        .agg(*[F.max(F.when(cond, scoped_rank(s, rank, rules)).otherwise(0)).alias(f"rank_{s.lower()}_{name}")
               for name, cond in cutoffs.items() for s in rules.scopes])
    )


def counts_at_two_cutoffs(customers: DataFrame, products: DataFrame, baselines: DataFrame, level: str,
                          first, second, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per distinct base area of ``level``: each of the 13 counts at ``second`` minus at ``first``."""
    received = F.col("received_at")
    cutoffs = {"t1": received <= utc_instant(first), "t2": received <= utc_instant(second)}
    # A row received after both cutoffs counts at neither.
    either = reduce(Column.__or__, cutoffs.values())
    return _count_changes(customers, products.where(either), cutoffs, baselines, level, rules)


def change_between_products(customers: DataFrame, before: DataFrame, after: DataFrame, baselines: DataFrame, level: str,
                            rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per distinct base area of ``level``: each count with products ``after`` minus with ``before``."""
    both = before.select(*PRODUCT_REPORT_COLUMNS, F.lit(1).alias("_version")).unionByName(
        after.select(*PRODUCT_REPORT_COLUMNS, F.lit(2).alias("_version")))
    versions = {"t1": F.col("_version") == 1, "t2": F.col("_version") == 2}
    return _count_changes(customers, both, versions, baselines, level, rules)


def _count_changes(customers: DataFrame, products: DataFrame, conditions: dict[str, Column], baselines: DataFrame,
                   level: str, rules: TierRules) -> DataFrame:
    """Each count over products meeting condition ``t2`` minus that over those meeting ``t1``."""
    ranks = ranks_at_cutoffs(products, conditions, rules)
    joined = customer_weights(customers).join(ranks, "customer_id", "left")
    exprs = []
    for scope in rules.scopes:
        for r, tier in enumerate(TIERS):
            c1 = F.coalesce(F.col(f"rank_{scope.lower()}_t1"), F.lit(0))
            c2 = F.coalesce(F.col(f"rank_{scope.lower()}_t2"), F.lit(0))
            delta = F.when(c2 == r, 1).otherwise(0) - F.when(c1 == r, 1).otherwise(0)
            exprs.append(F.sum(delta * F.col(WEIGHT)).alias(f"{tier}Customers{scope_suffix(scope)}"))
    deltas = joined.groupBy(area("GEOID", level).alias("_area")).agg(*exprs)
    areas = baselines.where(F.col("level") == level).select("GEOID").distinct()
    out = areas.join(deltas, areas["GEOID"] == deltas["_area"], "left")
    cols = count_columns(rules.scopes)
    # The total does not depend on products, so its change is always zero.
    return out.select("GEOID", F.lit(0).cast("bigint").alias("TotalCustomers"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols[1:]])


def tier_history(customers: DataFrame, products: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Every customer's ranks with the periods in which they held.

    Offers only arrive, so a rank only rises, and a customer's whole history follows from when
    each rank was first reached in each scope: two times for each scope, in one aggregate.
    Periods are numbered from 1, begin at ``valid_from`` and end before ``valid_to``; the first
    has no beginning and the last no end.
    """
    rank = F.when(passes(rules.upper), F.lit(2)).otherwise(F.lit(1))
    reached = {(s, r): f"_{s}_{r}" for s in rules.scopes for r in (1, 2)}
    first = (products.where(F.col("customer_id").isNotNull() & passes(rules.lower)).groupBy("customer_id")
             .agg(*[F.min(F.when(scoped_rank(s, rank, rules) >= r, F.col("received_at"))).alias(name) for (s, r), name in reached.items()]))
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    times = F.array_sort(F.array_distinct(F.array_compact(F.array(*reached.values()))))
    periods = (ids.join(first, "customer_id", "left").withColumn("_times", times)
               .select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("timestamp")), "_times")).alias("_n", "valid_from")))

    def rank_then(scope: str) -> Column:
        return sum((F.coalesce(F.col(reached[scope, r]) <= F.col("valid_from"), F.lit(False)).cast("int") for r in (1, 2)), F.lit(0))

    return periods.select("customer_id", (F.col("_n") + 1).alias("period"), "valid_from", F.get("_times", F.col("_n")).alias("valid_to"),
                          *[rank_then(s).alias(f"rank_{s.lower()}") for s in rules.scopes])


def ranks_at(history: DataFrame, time) -> DataFrame:
    """Every customer's ranks at ``time``, from a history alone."""
    when = utc_instant(time)
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
    return history.where(held).drop("period", "valid_from", "valid_to")
