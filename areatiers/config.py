"""Report configuration: Census levels, model scopes, quality thresholds and names.

Everything here is plain data so that a job can be configured without touching the
operators.  The defaults are the values the reports are defined with.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Census levels, finest first, with the number of leading GEOID characters that name an
# area at that level: block 15, block group 12, tract 11, county 5, state 2.
LEVELS: dict[str, int] = {
    "Blocks": 15,
    "Block Groups": 12,
    "Tracts": 11,
    "Counties": 5,
    "States": 2,
}

# The level one step finer than each level, for cross-level checks.
CHILD_LEVEL: dict[str, str] = {
    "Block Groups": "Blocks",
    "Tracts": "Block Groups",
    "Counties": "Tracts",
    "States": "Counties",
}

# Product model codes and their labels; A is the best model and C the lowest.
MODEL_LABELS: dict[int, str] = {4: "C", 2: "B", 1: "A"}

# Model scopes in report order: "All" takes every model code (including unlisted and
# null codes), the others one code each.
SCOPES: tuple[str, ...] = ("All", "C", "B", "A")
SCOPE_CODES: dict[str, int | None] = {"All": None, "C": 4, "B": 2, "A": 1}

# Customer tiers by rank.
TIERS: tuple[str, ...] = ("Bronze", "Silver", "Gold")

# Columns of the landed tables.
CUSTOMER_COLUMNS = (
    "customer_id", "latitude", "longitude", "GEOID", "customer_flag", "address", "updated_at",
)
PRODUCT_COLUMNS = (
    "business_id", "customer_id", "block_geoid", "product_model", "product_max_power",
    "product_min_power", "product_tier", "source_file", "reported_at", "received_at",
)
# The seven columns a product file declares, in their declared order.
PRODUCT_FILE_COLUMNS = (
    "business_id", "customer_id", "block_geoid", "product_model", "product_max_power",
    "product_min_power", "product_tier",
)
# The six product columns the reports read.
PRODUCT_REPORT_COLUMNS = PRODUCT_FILE_COLUMNS[1:]
BASE_COLUMNS = ("GEOID", "StateName", "Population", "Households", "MedianIncome", "PovertyRate")

# The flag text that marks an actual customer; anything else is a prospect.
CUSTOMER_FLAG = "True"


@dataclass(frozen=True)
class Threshold:
    """A product passes when it is warranted and both powers reach the minimums."""

    name: str
    max_power: int
    min_power: int


LOWER = Threshold("Lower", max_power=100, min_power=50)
UPPER = Threshold("Upper", max_power=1000, min_power=200)


@dataclass(frozen=True)
class TierRules:
    """Thresholds that decide a customer's tier within a scope.

    Gold: some product passes ``upper``; Silver: some product passes ``lower`` but none
    passes ``upper``; Bronze: none passes ``lower``.  The classification keeps only the
    best rank per customer, which is exact only when every product passing ``upper``
    also passes ``lower``, so the thresholds must be nested.
    """

    lower: Threshold = LOWER
    upper: Threshold = UPPER
    scopes: tuple[str, ...] = SCOPES
    scope_codes: dict[str, int | None] = field(default_factory=lambda: dict(SCOPE_CODES))

    def __post_init__(self) -> None:
        if self.upper.max_power < self.lower.max_power or self.upper.min_power < self.lower.min_power:
            raise ValueError("the upper threshold must lie inside the lower one")
        unknown = [s for s in self.scopes if s not in self.scope_codes]
        if unknown:
            raise ValueError(f"scopes without a model code: {unknown}")

    def threshold(self, name: str) -> Threshold:
        """The threshold called ``name``: 'Lower' or 'Upper' (Silver is a tier, not a threshold)."""
        for t in (self.lower, self.upper):
            if t.name == name:
                return t
        raise ValueError(f"unknown threshold {name!r}; expected 'Lower' or 'Upper'")


DEFAULT_RULES = TierRules()


def scope_suffix(scope: str) -> str:
    """Suffix that ends a scope's count names: empty for All, else the model label."""
    return "" if scope == "All" else scope


def count_columns(scopes: tuple[str, ...] = SCOPES) -> list[str]:
    """The 13 report counts in report order: the total, then three tiers per scope."""
    cols = ["TotalCustomers"]
    for scope in scopes:
        cols += [f"{tier}Customers{scope_suffix(scope)}" for tier in TIERS]
    return cols


COUNT_COLUMNS = count_columns()


def level_length(level: str) -> int:
    """Number of GEOID characters naming an area at ``level``."""
    try:
        return LEVELS[level]
    except KeyError:
        raise ValueError(f"unknown level {level!r}; expected one of {list(LEVELS)}") from None


def check_scope(scope: str, rules: TierRules = DEFAULT_RULES) -> str:
    """``scope`` if it is a known model scope, else ValueError."""
    if scope not in rules.scope_codes:
        raise ValueError(f"unknown scope {scope!r}; expected one of {list(rules.scope_codes)}")
    return scope


def check_tier(tier: str) -> str:
    """``tier`` if it is Bronze, Silver or Gold, else ValueError."""
    if tier not in TIERS:
        raise ValueError(f"unknown tier {tier!r}; expected one of {list(TIERS)}")
    return tier


@dataclass(frozen=True)
class RunPaths:
    """Where a run reads and writes, derived from data versions.

    Every input path comes from the requested version, so one version's data is never
    read or stored under another's name.  ``fmt`` is the stored-table format (Parquet
    by default; ``delta`` where that connector is installed).  Report names carry the
    product version, the level and the state, not the customer version: rerunning a
    product version with new customers replaces its reports.
    """

    customer_root: str
    product_root: str
    base_root: str
    tables_root: str
    output_root: str
    customer_version: str
    product_version: str
    fmt: str = "parquet"

    def customers_csv(self) -> str:
        cv = self.customer_version
        return f"{self.customer_root}/{cv}/{cv}.csv"

    def products_glob(self) -> str:
        return f"{self.product_root}/v{self.product_version}/product_*.csv"

    def base_csv(self, level: str) -> str:
        level_length(level)
        return f"{self.base_root}/{level}BaseData.csv"

    def stored_customers(self) -> str:
        return f"{self.tables_root}/customerLocations{self.customer_version}.{self.fmt}"

    def stored_products(self) -> str:
        return f"{self.tables_root}/product{self.product_version}.{self.fmt}"

    def stored_base(self, level: str) -> str:
        level_length(level)
        return f"{self.tables_root}/Base/{level}BaseData.{self.fmt}"

    def report_csv(self, level: str, state: str = "All") -> str:
        pv = self.product_version
        return f"{self.output_root}/{pv}/CustomerProduct{pv}{level}{state}.csv"

    def report_by_state(self, level: str, state: str = "All") -> str:
        return self.report_csv(level, state)[: -len(".csv")] + "_ByState.csv"

    def report_table(self, level: str, state: str = "All") -> str:
        pv = self.product_version
        return f"{self.tables_root}/{pv}/CustomerProduct{pv}{level}{state}.{self.fmt}"
