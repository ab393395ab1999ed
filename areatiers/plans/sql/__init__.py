"""Reference SQL for the jobs, written independently of the DataFrame plans.

Each file states what one job returns in plain SQL (DuckDB dialect) over the landed
tables registered as views under their names.  Tests run it and compare.  Parameters
are written ``{{name}}`` and filled in by :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

from areatiers.config import COUNT_COLUMNS, DEFAULT_RULES, level_length
from areatiers.sources.states import STATES

_DIR = Path(__file__).parent


def reference_sql(name: str, **params) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{{" + key + "}}", str(value))
    if "{{" in text:
        raise ValueError(f"unfilled parameter in {name}.sql")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def compose(*parts: tuple[str, dict]) -> str:
    """Join SQL files (a ``WITH`` prefix, more CTEs, a final ``SELECT``) into one statement."""
    return "\n".join(reference_sql(name, **params) for name, params in parts)


def _tiers(customer_where: str = "TRUE", product_where: str = "TRUE") -> tuple[str, dict]:
    return ("customer_tiers", {"customer_where": customer_where, "product_where": product_where})


def _n(level: str) -> int:
    return level_length(level)


_RANK = {"Bronze": 0, "Silver": 1, "Gold": 2}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _states_values() -> str:
    return ", ".join("(" + ", ".join(_quote(v) for v in row) + ")" for row in STATES)


def tier_report_sql(level: str) -> str:
    """One level's tier report."""
    return compose(_tiers(), ("area_counts", {"n": _n(level)}), ("tier_report", {"level": level}))


def all_level_reports_sql(state: str | None = None, received_by: str | None = None) -> str:
    """Every base row with its level's counts, national or for one state."""
    cw = "TRUE" if state is None else f"starts_with(GEOID, {_quote(state)})"
    pw = "TRUE" if state is None else f"starts_with(block_geoid, {_quote(state)})"
    if received_by is not None:
        pw += f" AND received_at <= TIMESTAMPTZ {_quote(received_by + '+00')}"
    return compose(_tiers(cw, pw), ("levels", {}), ("level_counts", {}), ("all_level_reports", {}))


def statement(name: str, **p) -> str:
    """The reference SQL of job ``name`` with its parameters."""
    level = p.get("level", "Counties")
    scope = p.get("scope", "All")
    if name.startswith("report_") and name[7:] in {"blocks", "block_groups", "tracts", "counties", "states"}:
        lvl = {"blocks": "Blocks", "block_groups": "Block Groups", "tracts": "Tracts",
               "counties": "Counties", "states": "States"}[name[7:]]
        return tier_report_sql(lvl)
    if name in ("export_report_table",):
        return tier_report_sql(level)
    if name in ("export_report_csv", "export_report_by_state"):
        # CSV cannot tell an empty text value from a missing one: both read back null.
        return reference_sql("csv_round_trip", report=tier_report_sql(level))
    if name in ("national_tier_reports", "rerun_reports_after_stop"):
        return all_level_reports_sql()
    if name == "clean_tier_reports":
        return reference_sql("clean_inputs", report=all_level_reports_sql())
    if name == "refresh_tier_reports":
        lists = {key: ", ".join(before + c for c in COUNT_COLUMNS) for key, before in (("counts", ""), ("n_counts", "n."), ("p_counts", "p."))}
        return reference_sql(name, current=all_level_reports_sql(), previous=all_level_reports_sql(), **lists)
    if name == "single_state_tier_reports":
        return all_level_reports_sql(state=p["state"])
    if name == "tier_reports_as_of":
        return compose(_tiers(product_where=f"received_at <= TIMESTAMPTZ {_quote(p['cutoff'] + '+00')}"),
                       ("area_counts", {"n": _n(level)}), ("tier_report", {"level": level}))
    if name == "tier_change_between_cutoffs":
        return reference_sql(name, first=p["first"], second=p["second"], level=level, n=_n(level))
    if name == "model_tier_matrix":
        return compose(_tiers(), ("area_counts", {"n": _n(level)}), ("model_tier_matrix", {}))
    if name == "geo_rollup":
        return compose(_tiers(), ("levels", {}), ("level_counts", {}), ("geo_rollup", {}))
    if name == "tier_counts":
        return compose(_tiers(), ("tier_counts", {"n": _n(level), "scope": scope.lower(), "rank": _RANK[p.get("tier", "Gold")]}))
    if name in ("bronze_customers", "silver_customers", "gold_customers"):
        tier = name.split("_")[0].capitalize()
        return compose(_tiers(), ("tier_members", {"scope": scope.lower(), "rank": _RANK[tier]}))
    if name == "customer_tier_ranks":
        return compose(_tiers(), ("customer_tier_ranks", {}))
    if name in ("total_customers", "distinct_geographies", "geo_prefix", "tier_flows_between_versions"):
        return reference_sql(name, n=_n(level))
    if name in ("customer_flag_filter", "customer_cast", "duplicate_product_rows", "resubmitted_product_rows",
                "file_row_reconciliation", "product_header_check", "customer_quarantine", "product_quarantine",
                "baseline_quarantine", "latest_customer_locations", "customer_moves", "hierarchy_consistency",
                "business_reach", "business_state_footprint", "best_product_per_customer",
                "power_distribution_by_model", "materialize_inputs", "pivotal_businesses",
                "county_competition", "state_totals_from_blocks", "locate_customers_without_area",
                "customer_version_diff", "business_version_diff", "customer_tier_history",
                "product_file_power_shift"):
        return reference_sql(name)
    if name == "publishable_tier_counts":
        return reference_sql(name, k=p.get("min_customers", 10))
    if name in ("customer_state_filter", "product_state_filter"):
        return reference_sql(name, state=p["state"])
    if name == "quality_slice":
        t = DEFAULT_RULES.threshold(p.get("threshold", "Upper"))
        code = DEFAULT_RULES.scope_codes[scope]
        return reference_sql(name, max_power=t.max_power, min_power=t.min_power,
                             code="NULL" if code is None else code)
    if name in ("load_customers", "read_through_customers"):
        return reference_sql("load_customers", state=_quote(p.get("state", "All")))
    if name == "load_products":
        return reference_sql(name, state=_quote(p.get("state", "All")))
    if name == "load_baselines":
        return reference_sql(name, level=level)
    if name in ("customers_outside_base", "report_coverage"):
        return compose(("actual_customers", {}), ("levels", {}), (name, {}))
    if name in ("orphan_products", "product_block_mismatch", "duplicate_customer_ids"):
        return compose(("actual_customers", {}), (name, {}))
    if name == "late_product_rows":
        return reference_sql(name, days=p.get("days", 7))
    if name == "tier_shares":
        return compose(_tiers(), ("county_tiers", {"level": level, "n": _n(level)}), ("tier_shares", {}))
    if name in ("top_counties_by_gold_share", "county_rank_within_state", "gold_deserts"):
        params = {k: v for k, v in p.items() if k in ("k", "min_customers")}
        return compose(_tiers(), ("county_tiers", {"level": "Counties", "n": 5}), (name, params))
    if name in ("tiers_by_income_band", "scope_tier_crosstab", "warranty_gap_customers"):
        return compose(_tiers(), (name, {}))
    if name == "state_run_differences":
        return compose(_tiers(), (name, {"state": p["state"]}))
    if name == "base_state_lookup":
        return reference_sql(name, states=_states_values())
    raise KeyError(name)
