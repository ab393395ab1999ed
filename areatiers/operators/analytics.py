"""Analyses of the tiers: shares, rankings, income bands, businesses and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, TierRules, level_length
from areatiers.functions.geography import area, in_state, state_of
from areatiers.functions.quality import passes, product_rank, scoped_rank
from areatiers.functions.text import ascii_digits
from areatiers.operators.counts import count_rows
from areatiers.operators.tiers import classify_weighted, rank_column, tier_name, with_ranks


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def all_scope_counts(customers: DataFrame, products: DataFrame, level: str,
                     rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per area at ``level``: customers and Bronze/Silver/Gold counts over all models."""
    ranked = classify_weighted(customers, products, rules)
    rank = F.col(rank_column("All"))
    return ranked.groupBy(area("GEOID", level).alias("area")).agg(
        count_rows(ranked).alias("customers"),
        count_rows(ranked, rank == 0).alias("bronze"),
        count_rows(ranked, rank == 1).alias("silver"),
        count_rows(ranked, rank == 2).alias("gold"),
    )


def base_areas(baselines: DataFrame, level: str) -> DataFrame:
    """Distinct base areas of ``level`` with the least StateName among their rows."""
    level_length(level)
    return (baselines.where(F.col("level") == level)
            .groupBy("GEOID").agg(F.min("StateName").alias("StateName")))


def area_tiers(customers: DataFrame, products: DataFrame, baselines: DataFrame, level: str,
               rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Distinct base areas with customers, bronze, silver and gold (zeros when none)."""
    counts = all_scope_counts(customers, products, level, rules)
    joined = base_areas(baselines, level).join(counts, F.col("GEOID") == F.col("area"), "left")
    return joined.select(
        "GEOID", "StateName",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("customers", "bronze", "silver", "gold")],
    )


def tier_shares(customers: DataFrame, products: DataFrame, baselines: DataFrame, level: str,
                rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per distinct base area of ``level``: customers and each tier's share (null without customers)."""
    t = area_tiers(customers, products, baselines, level, rules)
    n = F.col("customers")
    return t.select("GEOID", "customers",
                    _ratio(F.col("bronze"), n).alias("bronze_share"),
                    _ratio(F.col("silver"), n).alias("silver_share"),
                    _ratio(F.col("gold"), n).alias("gold_share"))


def top_counties_by_gold_share(customers: DataFrame, products: DataFrame, baselines: DataFrame,
                               k: int = 20, min_customers: int = 50,
                               rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """The k counties with the highest Gold share among those with enough customers.

    The top k is taken with a distributed ordered limit; only those k rows are ranked.
    """
    t = area_tiers(customers, products, baselines, "Counties", rules)
    share = _ratio(F.col("gold"), F.col("customers"))
    order = [F.col("gold_share").desc(), F.col("customers").desc(), F.col("GEOID").asc()]
    top = (t.where(F.col("customers") >= min_customers)
           .select("GEOID", "StateName", "customers", share.alias("gold_share"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "GEOID", "StateName", "customers", "gold_share")


def county_rank_within_state(customers: DataFrame, products: DataFrame, baselines: DataFrame,
                             rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Each county's rank within its state by Gold share (1 + counties strictly above)."""
    t = area_tiers(customers, products, baselines, "Counties", rules)
    share = _ratio(F.col("gold"), F.col("customers"))
    scored = t.select(state_of("GEOID").alias("state"), "GEOID", "customers", share.alias("gold_share"))
    w = Window.partitionBy("state").orderBy(F.col("gold_share").desc_nulls_last())
    return scored.select(
        "state", "GEOID", "customers", "gold_share",
        F.when(F.col("gold_share").isNotNull(), F.rank().over(w)).cast("int").alias("state_rank"),
    )


def gold_deserts(customers: DataFrame, products: DataFrame, baselines: DataFrame,
                 min_customers: int = 100, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Counties with at least ``min_customers`` customers and not one Gold customer."""
    t = area_tiers(customers, products, baselines, "Counties", rules)
    return (t.where((F.col("customers") >= min_customers) & (F.col("gold") == 0))
            .select("GEOID", "StateName", "customers", "silver", "bronze"))


# Income bands of a block's median household income: (label, lower bound), ascending.
INCOME_BANDS = (("under 40000", 0), ("40000-74999", 40000), ("75000-124999", 75000),
                ("125000 and over", 125000))


def median_income() -> Column:
    """A base row's median household income, null where it isn't a whole number."""
    return F.when(ascii_digits("MedianIncome"), F.col("MedianIncome").try_cast("decimal(38,0)"))


def income_band(income: str) -> Column:
    """The label of the income band that the column ``income`` falls in; 'unknown' if null."""
    band = F.lit("unknown")
    for label, low in INCOME_BANDS:
        band = F.when(F.col(income) >= low, F.lit(label)).otherwise(band)
    return band


def tiers_by_income_band(customers: DataFrame, products: DataFrame, baselines: DataFrame,
                         rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Customers' tier mix by their block's median income band ('unknown' without one)."""
    income = (baselines.where((F.col("level") == "Blocks") & ascii_digits("MedianIncome"))
              .groupBy(F.col("GEOID").alias("_block"))
              .agg(F.max(median_income()).alias("_income")))
    ranked = classify_weighted(customers, products, rules)
    placed = ranked.join(income, area("GEOID", "Blocks") == F.col("_block"), "left")
    rank = F.col(rank_column("All"))
    return placed.groupBy(income_band("_income").alias("band")).agg(
        count_rows(placed).alias("customers"),
        count_rows(placed, rank == 0).alias("bronze"),
        count_rows(placed, rank == 1).alias("silver"),
        count_rows(placed, rank == 2).alias("gold"),
    )


def business_reach(products: DataFrame, customers: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per business: product rows, and distinct known customers reached overall, at the
    lower threshold and at the upper threshold.

    Products are first reduced to one row per (business, customer id), so the join with
    the customer ids and the final count see no duplicates, and a business holding a
    large share of the rows is combined map-side.
    """
    pairs = products.groupBy("business_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(passes(rules.lower), 1).otherwise(0)).alias("_lower"),
        F.max(F.when(passes(rules.upper), 1).otherwise(0)).alias("_upper"),
    )
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    joined = pairs.join(ids, "customer_id", "left")
    known = F.col("_known").isNotNull()
    return joined.groupBy("business_id").agg(
        F.sum("_rows").cast("bigint").alias("product_rows"),
        F.count(F.when(known, 1)).alias("customers"),
        F.count(F.when(known & (F.col("_lower") == 1), 1)).alias("lower_customers"),
        F.count(F.when(known & (F.col("_upper") == 1), 1)).alias("upper_customers"),
    )


def business_state_footprint(products: DataFrame) -> DataFrame:
    """Per business and state of the recorded block: rows, distinct customer ids, share."""
    located = products.where(F.col("block_geoid").isNotNull()).withColumn("state", state_of("block_geoid"))
    per = located.groupBy("business_id", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("customers")
    )
    # The window runs over the aggregated rows: at most one per state for each business.
    total = F.sum("rows").over(Window.partitionBy("business_id"))
    return per.select("business_id", "state", "rows", "customers",
                      (F.col("rows").cast("double") / total.cast("double")).alias("share"))


def warranty_gap_customers(customers: DataFrame, products: DataFrame,
                           rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Customers not Gold only because their strong products lack a warranty."""
    strong_unwarranted = (
        (F.col("product_max_power") >= rules.upper.max_power)
        & (F.col("product_min_power") >= rules.upper.min_power)
        & ~F.col("product_tier").eqNullSafe(1)
    )
    per_customer = (
        products.where(F.col("customer_id").isNotNull() & (passes(rules.lower) | strong_unwarranted))
        .groupBy("customer_id")
        .agg(F.max(F.when(passes(rules.upper), 2).when(passes(rules.lower), 1).otherwise(0)).alias("_rank"),
             F.max(F.when(strong_unwarranted, 1).otherwise(0)).alias("_gap"))
        .where(F.col("_gap") == 1)
    )
    joined = with_ranks(customers, per_customer.where(F.col("_rank") < 2)).where(F.col("_rank").isNotNull())
    return joined.select("customer_id", "GEOID", tier_name(F.col("_rank")).alias("tier"))


# Sentinel below every 32-bit power, so a null power ranks lowest.
_NULL_POWER = -(1 << 40)


def best_product_per_customer(customers: DataFrame, products: DataFrame,
                              rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Each known customer id's single best product row.

    Best is the highest quality, then maximum power, then minimum power (nulls lowest),
    then the least business id, model, file and receipt time.  The choice is one
    ``min`` over a struct whose leading fields are negated, an aggregate that combines
    map-side, so a customer with very many rows never lands whole in one task.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    quality = product_rank(rules)
    key = F.struct(
        (-quality).alias("q"),
        (-F.coalesce(F.col("product_max_power").cast("bigint"), F.lit(_NULL_POWER))).alias("hi"),
        (-F.coalesce(F.col("product_min_power").cast("bigint"), F.lit(_NULL_POWER))).alias("lo"),
        F.col("business_id"), F.col("product_model"), F.col("source_file"), F.col("received_at"),
        F.col("product_tier"), F.col("product_max_power"), F.col("product_min_power"),
        quality.alias("quality"),
    )
    best = (products.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min(key).alias("_b"))
            .join(ids, "customer_id", "left_semi"))
    return best.select("customer_id", "_b.business_id", "_b.product_model", "_b.product_max_power",
                       "_b.product_min_power", "_b.product_tier", F.col("_b.quality").cast("int").alias("quality"))


# Buckets of maximum power: (label, lower bound), ascending; null and negative apart.
POWER_BUCKETS = (("0-99", 0), ("100-999", 100), ("1000 and over", 1000))


def power_distribution_by_model(products: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Rows per model code and maximum-power bucket, with the rows exactly on a threshold."""
    hi = F.col("product_max_power")
    bucket = F.when(hi.isNull(), F.lit("null")).when(hi < 0, F.lit("negative"))
    for label, low in reversed(POWER_BUCKETS):
        bucket = bucket.when(hi >= low, F.lit(label))
    thresholds = sorted({rules.lower.max_power, rules.upper.max_power})
    return products.groupBy("product_model", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(hi.isin(*thresholds), 1)).alias("at_threshold"),
    )


def scope_tier_crosstab(customers: DataFrame, products: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Customers by overall tier against tier within each model scope.

    Counted first per combination of the four ranks (at most 81 groups), then spread
    to one row per scope, so the expansion runs on a tiny table.
    """
    ranked = classify_weighted(customers, products, rules, keys=())
    ranks = [rank_column(s) for s in rules.scopes]
    combos = ranked.groupBy(*ranks).agg(count_rows(ranked).alias("customers"))
    per_scope = F.array(*[
        F.struct(F.lit(s).alias("scope"), F.col(rank_column(s)).alias("r")) for s in rules.scopes if s != "All"
    ])
    spread = combos.select(rank_column("All"), "customers", F.explode(per_scope).alias("_s"))
    return spread.groupBy(
        F.col("_s.scope").alias("scope"),
        tier_name(F.col(rank_column("All"))).alias("all_tier"),
        tier_name(F.col("_s.r")).alias("scope_tier"),
    ).agg(F.sum("customers").cast("bigint").alias("customers"))


def state_run_differences(customers: DataFrame, products: DataFrame, state: str,
                          rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Customer rows of ``state`` whose tier differs between the national and state runs.

    One pass over the products computes both ranks per scope: national over all rows,
    state over rows recorded in the state.
    """
    rank = F.when(passes(rules.upper), F.lit(2)).otherwise(F.lit(1))
    local = in_state("block_geoid", state)
    ranks = (
        products.where(F.col("customer_id").isNotNull() & passes(rules.lower))
        .groupBy("customer_id")
        .agg(*[F.max(scoped_rank(s, rank, rules)).alias(f"n_{s}") for s in rules.scopes],
             *[F.max(F.when(local, scoped_rank(s, rank, rules)).otherwise(0)).alias(f"s_{s}") for s in rules.scopes])
    )
    joined = with_ranks(customers.where(F.col("customer_id").isNotNull() & in_state("GEOID", state)), ranks)
    per_scope = F.array(*[
        F.struct(F.lit(s).alias("scope"),
                 F.coalesce(F.col(f"n_{s}"), F.lit(0)).alias("n"),
                 F.coalesce(F.col(f"s_{s}"), F.lit(0)).alias("s"))
        for s in rules.scopes
    ])
    spread = joined.select("customer_id", "GEOID", F.explode(per_scope).alias("_d"))
    return spread.where(F.col("_d.n") != F.col("_d.s")).select(
        "customer_id", "GEOID", F.col("_d.scope").alias("scope"),
        tier_name(F.col("_d.n")).alias("national_tier"), tier_name(F.col("_d.s")).alias("state_tier"),
    )


def base_state_lookup(baselines: DataFrame, states: DataFrame) -> DataFrame:
    """Every base row with the official state name and abbreviation of its code.

    The state table has 56 rows, so it is broadcast.
    """
    dim = F.broadcast(states.select(F.col("STATEFP20").alias("_code"), "state_name", "state_abbr"))
    joined = baselines.join(dim, state_of("GEOID") == F.col("_code"), "left")
    return joined.select("GEOID", "level", "StateName", "state_name", "state_abbr")


def pivotal_businesses(products: DataFrame, customers: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Businesses that alone hold a customer's tier, over all models.

    ``gold_sole``: distinct actual customer ids whose only business offering a product
    passing the upper threshold is this one (without it they would drop below Gold).
    ``silver_sole``: distinct non-Gold actual customer ids whose only business offering
    a product passing the lower threshold is this one (without it they would be
    Bronze).  Only businesses with at least one such customer are listed.

    Products are reduced to one row per (customer, business) and then to one row per
    customer with counts of providers, so no customer's businesses are ever gathered
    into a list.
    """
    pairs = (products.where(F.col("customer_id").isNotNull() & passes(rules.lower))
             .groupBy("customer_id", "business_id")
             .agg(F.max(F.when(passes(rules.upper), 1).otherwise(0)).alias("_up")))
    per_customer = pairs.groupBy("customer_id").agg(
        F.count(F.when(F.col("_up") == 1, 1)).alias("_n_up"),
        F.count(F.lit(1)).alias("_n_low"),
        F.min(F.when(F.col("_up") == 1, F.col("business_id"))).alias("_up_b"),
        F.min("business_id").alias("_low_b"),
    )
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = per_customer.join(ids, "customer_id", "left_semi")
    credit = known.select(
        F.when(F.col("_n_up") == 1, F.col("_up_b"))
         .when((F.col("_n_up") == 0) & (F.col("_n_low") == 1), F.col("_low_b")).alias("business_id"),
        (F.col("_n_up") == 1).alias("_gold"),
    ).where(F.col("business_id").isNotNull())
    return credit.groupBy("business_id").agg(
        F.count(F.when(F.col("_gold"), 1)).alias("gold_sole"),
        F.count(F.when(~F.col("_gold"), 1)).alias("silver_sole"),
    )


def county_competition(products: DataFrame, customers: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """How concentrated the qualifying offers are in each county.

    A county's offers are the product rows passing the lower threshold whose customer
    id is an actual customer located in the county (an id located in two counties
    counts in both).  ``providers``: distinct businesses among them; ``offers``: the
    rows; ``hhi``: the sum of squared business shares of the rows (1 for a monopoly);
    ``top_business`` and ``top_share``: the business with the most rows (ties to the
    least id) and its share.
    """
    located = (customers.where(F.col("customer_id").isNotNull() & F.col("GEOID").isNotNull())
               .select("customer_id", area("GEOID", "Counties").alias("county")).distinct())
    offers = (products.where(F.col("customer_id").isNotNull() & passes(rules.lower))
              .groupBy("customer_id", "business_id").agg(F.count(F.lit(1)).alias("_rows")))
    per_business = (offers.join(located, "customer_id", "inner")
                    .groupBy("county", "business_id").agg(F.sum("_rows").alias("_rows")))
    # The window runs over one county's businesses, aggregated: a bounded set.
    total = F.sum("_rows").over(Window.partitionBy("county"))
    shared = per_business.withColumn("_share", F.col("_rows") / total)
    return shared.groupBy("county").agg(
        F.count(F.lit(1)).alias("providers"),
        F.sum("_rows").cast("bigint").alias("offers"),
        F.sum(F.col("_share") * F.col("_share")).alias("hhi"),
        F.min(F.struct((-F.col("_rows")).alias("r"), F.col("business_id").alias("b"), F.col("_share").alias("s"))).alias("_top"),
    ).select("county", "providers", "offers", "hhi",
             F.col("_top.b").alias("top_business"), F.col("_top.s").alias("top_share"))
