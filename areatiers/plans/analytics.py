"""Jobs that analyse the tiers, businesses and products, and estimate from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatiers.config import DEFAULT_RULES
from areatiers.functions.quality import passes
from areatiers.operators import analytics, estimates, modeling, proximity, upgrades
from areatiers.operators.filters import actual_customers, check_state
from areatiers.plans.inputs import report_inputs
from areatiers.sources import landed
from areatiers.sources.states import state_dimension


def _inputs(spark, tables_dir):
    i = report_inputs(spark, tables_dir)
    return i.customers, i.products, i.baselines


def tier_shares(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """Per base area of ``level``: customers and the Bronze, Silver and Gold shares."""
    return analytics.tier_shares(*_inputs(spark, tables_dir), level)


def top_counties_by_gold_share(spark: SparkSession, tables_dir: str, k: int = 20, min_customers: int = 50) -> DataFrame:
    """The ``k`` counties with the highest Gold share among those with enough customers."""
    return analytics.top_counties_by_gold_share(*_inputs(spark, tables_dir), k, min_customers)


def county_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county's rank by Gold share within its state."""
    return analytics.county_rank_within_state(*_inputs(spark, tables_dir))


def gold_deserts(spark: SparkSession, tables_dir: str, min_customers: int = 100) -> DataFrame:
    """Counties with at least ``min_customers`` customers and no Gold customer."""
    return analytics.gold_deserts(*_inputs(spark, tables_dir), min_customers)


def tiers_by_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier mix by the median income band of the customer's block."""
    return analytics.tiers_by_income_band(*_inputs(spark, tables_dir))


def business_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: product rows and known customers reached at each threshold."""
    customers = actual_customers(landed.customer_locations(spark, tables_dir))
    return analytics.business_reach(landed.products(spark, tables_dir), customers)


def business_state_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and state: product rows, distinct customer ids and share of rows."""
    return analytics.business_state_footprint(landed.products(spark, tables_dir))


def warranty_gap_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who are not Gold only because strong products lack a warranty."""
    customers = actual_customers(landed.customer_locations(spark, tables_dir))
    return analytics.warranty_gap_customers(customers, landed.products(spark, tables_dir))


def best_product_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each actual customer id's best product row."""
    customers = actual_customers(landed.customer_locations(spark, tables_dir))
    return analytics.best_product_per_customer(customers, landed.products(spark, tables_dir))


def power_distribution_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum power histogram per model code."""
    return analytics.power_distribution_by_model(landed.products(spark, tables_dir))


def scope_tier_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall tier against tier within each model scope."""
    i = report_inputs(spark, tables_dir)
    return analytics.scope_tier_crosstab(i.customers, i.products)


def state_run_differences(spark: SparkSession, tables_dir: str, state: str | int = "19") -> DataFrame:
    """Customers of ``state`` classified differently by a single-state run."""
    i = report_inputs(spark, tables_dir)
    return analytics.state_run_differences(i.customers, i.products, check_state(state))


def base_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every base row with its official state name and abbreviation."""
    return analytics.base_state_lookup(landed.area_baselines(spark, tables_dir), state_dimension(spark))


def approx_customers_per_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct actual customer ids per county."""
    return estimates.approx_customers_per_county(actual_customers(landed.customer_locations(spark, tables_dir)))


def approx_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of maximum power per model code."""
    return estimates.approx_power_quantiles(landed.products(spark, tables_dir))


def approx_top_businesses(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of all product rows."""
    return estimates.top_businesses(landed.products(spark, tables_dir), min_share)


def tier_raking_to_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer weights matching county populations and income bands, with resident tier counts."""
    return modeling.tier_raking_to_population(*_inputs(spark, tables_dir))


def small_area_gold_share_smoothing(spark: SparkSession, tables_dir: str, prior_strength: float = 20.0) -> DataFrame:
    """Block Gold shares shrunk toward tract, county and state shares."""
    return modeling.small_area_gold_share_smoothing(*_inputs(spark, tables_dir), prior_strength)


def gold_share_model_from_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County Gold share modelled on income, poverty and population."""
    return modeling.gold_share_model_from_baselines(*_inputs(spark, tables_dir))


def area_tier_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Counties clustered by their twelve-way scope-and-tier mix."""
    return modeling.area_tier_profile_clusters(*_inputs(spark, tables_dir), k=k)


def impute_tiers_without_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely tiers of customers without products, from their block group."""
    i = report_inputs(spark, tables_dir)
    return modeling.impute_tiers_without_products(i.customers, i.products)


def sampled_state_report(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """The States report estimated from a sample of customers."""
    return modeling.sampled_state_report(*_inputs(spark, tables_dir), fraction=fraction, seed=seed)


def pivotal_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses that alone give customers their Gold or Silver tier."""
    customers = actual_customers(landed.customer_locations(spark, tables_dir))
    return analytics.pivotal_businesses(landed.products(spark, tables_dir), customers)


def county_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers, offers and concentration of qualifying offers per county."""
    customers = actual_customers(landed.customer_locations(spark, tables_dir))
    return analytics.county_competition(landed.products(spark, tables_dir), customers)


def business_upgrade_plan(spark: SparkSession, tables_dir: str, picks: int = 10) -> DataFrame:
    """The businesses to upgrade to Gold quality, in the order that lifts the most customers."""
    customers = actual_customers(landed.customer_locations(spark, tables_dir))
    return upgrades.upgrade_plan(upgrades.liftable_customers(customers, landed.products(spark, tables_dir)), picks)


def upgrade_project_areas(spark: SparkSession, tables_dir: str, metres: float = 500, min_customers: int = 5) -> DataFrame:
    """Areas where many Bronze customers live close together, whatever Census areas they lie in."""
    places = proximity.latest_places(actual_customers(landed.customer_locations(spark, tables_dir)))
    served = landed.products(spark, tables_dir).where(passes(DEFAULT_RULES.lower)).select("customer_id")
    return proximity.areas_of_neighbours(places.join(served, "customer_id", "left_anti"), metres, min_customers)
