"""Tier reports per Census level, and the whole national or single-state job.

The whole job classifies customers once for all scopes, counts them once per full
GEOID, rolls those counts up to all levels and left-joins them onto all base rows at
once.  The stored result is what the CSV files are cut from: one product scan and two
joins for all five levels.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, LEVELS, PRODUCT_REPORT_COLUMNS, TierRules, count_columns
from areatiers.functions.geography import area
from areatiers.functions.text import ascii_digits
from areatiers.operators.counts import geo_rollup, geoid_counts, roll_up, tier_counts_by
from areatiers.operators.filters import actual_customers, check_state
from areatiers.operators.history import change_between_products, counts_at_two_cutoffs, ranks_at, tier_history
from areatiers.operators.publication import finest_areas
from areatiers.operators.refresh import delivery, refresh_reports
from areatiers.operators.report import attach_counts, level_base
from areatiers.operators.report import state_totals_from_blocks as compare_state_totals
from areatiers.operators.repair import current_customers, unusable_rows, with_repaired_keys, with_trimmed_ids
from areatiers.operators.tiers import classify, classify_weighted, customer_weights, rank_column
from areatiers.plans.inputs import ReportInputs, report_inputs, stored_report_inputs, versioned_inputs
from areatiers.sinks import export_report, write_csv_single
from areatiers.sources import landed
from areatiers.sources.stored import files_digest, fresh_dir, open_run, path_exists, set_mark, store, table_state


def level_report(inputs: ReportInputs, level: str, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """One level's report in a single plan: base rows with their 13 counts."""
    classified = classify_weighted(inputs.customers, inputs.products, rules)
    counts = tier_counts_by(classified, area("GEOID", level), "area", rules)
    return attach_counts(level_base(inputs.baselines, level), counts)


def report_from_geoid_counts(counts: DataFrame, baselines: DataFrame, level: str) -> DataFrame:
    """One level's report from stored per-GEOID counts."""
    return attach_counts(level_base(baselines, level), roll_up(counts, level))


def report_file_name(level: str, state: str = "All", version: str = "") -> str:
    """The report's name: CustomerProduct{version}{level}{state}.csv (level name verbatim)."""
    return f"CustomerProduct{version}{level}{state}.csv"


def all_level_reports(inputs: ReportInputs, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Every base row with its level's 13 counts: one classification, one rollup, one join."""
    columns = count_columns(rules.scopes)
    rolled = geo_rollup(geoid_counts(inputs.customers, inputs.products, rules), columns)
    base = [c for c in inputs.baselines.columns if c != "level"]
    joined = inputs.baselines.join(rolled.withColumnRenamed("area", "GEOID"), ["level", "GEOID"], "left")
    return joined.select("level", *base, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def write_reports(spark: SparkSession, inputs: ReportInputs, run_dir: str, out_dir: str, state: str,
                  levels: tuple[str, ...], rules: TierRules, version: str = "") -> DataFrame:
    """Store all reports under ``run_dir`` and write each level's CSV file to ``out_dir``.

    What a stopped run finished is kept; everything else replaces earlier output.
    """
    stored_at = f"{run_dir}/reports"
    if table_state(spark, stored_at) != "complete":
        store(all_level_reports(inputs, rules), stored_at, mode="overwrite")
    reports = spark.read.parquet(stored_at)

    def write(level: str) -> None:
        write_csv_single(reports.where(F.col("level") == level).drop("level"), f"{out_dir}/{report_file_name(level, state, version)}")
        set_mark(spark, f"{run_dir}/{level}.written")

    # The levels are independent small jobs, submitted together so their one-task writes overlap.
    pending = [level for level in levels if not path_exists(spark, f"{run_dir}/{level}.written")]
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        list(pool.map(write, pending))
    return reports


def run_tier_reports(spark: SparkSession, inputs: ReportInputs, out_dir: str, state: str = "All",
                     levels: tuple[str, ...] = tuple(LEVELS), rules: TierRules = DEFAULT_RULES,
                     version: str = "", resume: bool = False) -> DataFrame:
    """Write every level's report as one headed CSV file under ``out_dir``; returns them stacked.

    A run starts anew and replaces earlier reports.  With ``resume`` it goes on where the
    latest run in ``out_dir`` stopped, if that had the same state, rules and input files.
    """
    state = check_state(state)
    about = repr((state, rules, version, files_digest([inputs.customers, inputs.products, inputs.baselines])))
    return write_reports(spark, inputs, open_run(spark, out_dir, about, resume), out_dir, state, levels, rules, version)


def run_versioned_reports(spark: SparkSession, paths, state: str | int = "All", store_inputs: bool = True,
                          write_csv: bool = True, split_by_state: bool = False, write_table: bool = False,
                          levels: tuple[str, ...] = tuple(LEVELS),
                          rules: TierRules = DEFAULT_RULES) -> dict[str, list[str]]:
    """The whole job over versioned raw inputs, with any combination of outputs.

    ``paths`` is a :class:`~areatiers.config.RunPaths`.  Inputs are loaded once
    (through stored typed copies when ``store_inputs``), customers are classified once
    and counted per GEOID into a stored table, and each level's report is written as
    one CSV file, as CSV folders per state, and/or as a stored table.  Every report
    output replaces the previous one.  Returns the paths written per level.
    """
    state = check_state(state)
    inputs = versioned_inputs(spark, paths, state, store_inputs)
    counts_path = f"{paths.tables_root}/{paths.product_version}/geoid_counts_{paths.customer_version}_{state}"
    counts = store(geoid_counts(inputs.customers, inputs.products, rules), counts_path, fmt="parquet", mode="overwrite")
    written = {}
    for level in levels:
        report = report_from_geoid_counts(counts, inputs.baselines, level)
        written[level] = export_report(
            report,
            csv_path=paths.report_csv(level, state) if write_csv else None,
            by_state_path=paths.report_by_state(level, state) if split_by_state else None,
            table_path=paths.report_table(level, state) if write_table else None,
            fmt=paths.fmt,
        )
    return written


# Jobs over a folder of landed tables -------------------------------------------------

def report_level(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """One level's tier report over a folder of landed tables."""
    return level_report(report_inputs(spark, tables_dir), level)


def report_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks report: every block base row with its 13 customer counts."""
    return report_level(spark, tables_dir, "Blocks")


def report_block_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block Groups report: every block-group base row with its 13 customer counts."""
    return report_level(spark, tables_dir, "Block Groups")


def report_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts report: every tract base row with its 13 customer counts."""
    return report_level(spark, tables_dir, "Tracts")


def report_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties report: every county base row with its 13 customer counts."""
    return report_level(spark, tables_dir, "Counties")


def report_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States report: every state base row with its 13 customer counts."""
    return report_level(spark, tables_dir, "States")


def national_tier_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole national job: five level reports written as CSV files, returned stacked."""
    out_dir = out_dir or fresh_dir(spark, "national-reports")
    return run_tier_reports(spark, report_inputs(spark, tables_dir), out_dir)


def single_state_tier_reports(spark: SparkSession, tables_dir: str, state: str | int = "19",
                              out_dir: str | None = None) -> DataFrame:
    """The whole job for one state: only customers and products recorded there take part.

    Other states' base areas stay in the reports with zeros.  The state filters are
    prefix filters pushed into the Parquet scans.
    """
    state = check_state(state)
    out_dir = out_dir or fresh_dir(spark, f"state-{state}-reports")
    return run_tier_reports(spark, report_inputs(spark, tables_dir, state), out_dir, state)


def rerun_reports_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run, or resume after a stop, the national job in ``out_dir``.

    Inputs go through stored typed copies kept with the run's progress.  Whatever the
    latest run finished is reused if the tables have not changed since, and whatever a
    stop left partial is rebuilt, so the reports end equal to one uninterrupted run.
    """
    out_dir = out_dir or fresh_dir(spark, "national-reports")
    tables = report_inputs(spark, tables_dir)
    about = repr(("All", DEFAULT_RULES, files_digest([tables.customers, tables.products, tables.baselines])))
    run_dir = open_run(spark, out_dir, about, resume=True)
    inputs = stored_report_inputs(spark, tables_dir, f"{run_dir}/inputs", rebuild_partial=True)
    return write_reports(spark, inputs, run_dir, out_dir, "All", tuple(LEVELS), DEFAULT_RULES)


def tier_reports_as_of(spark: SparkSession, tables_dir: str, level: str = "Counties",
                       cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """One level's report as it stood at ``cutoff``: only products received by then count."""
    return level_report(report_inputs(spark, tables_dir, received_by=cutoff), level)


def tier_change_between_cutoffs(spark: SparkSession, tables_dir: str, level: str = "Counties",
                                first: str = "2026-03-01 00:00:00",
                                second: str = "2026-05-01 00:00:00") -> DataFrame:
    """Per distinct base area of ``level``, each count at ``second`` minus at ``first``.

    Both cutoffs come from one pass over the products: a row counts at a cutoff when
    received by it, and the ranks for both are aggregated together.
    """
    customers = report_inputs(spark, tables_dir).customers
    return counts_at_two_cutoffs(customers, landed.products(spark, tables_dir),
                                 landed.area_baselines(spark, tables_dir), level, first, second)


def state_totals_from_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per States base row: its total, the total over its Blocks report rows, and the gap.

    Both reports roll up the same per-GEOID counts in one plan, so Spark computes the
    classification once and reuses its shuffle for both.
    """
    inputs = report_inputs(spark, tables_dir)
    counts = geoid_counts(inputs.customers, inputs.products)
    return compare_state_totals(report_from_geoid_counts(counts, inputs.baselines, "Blocks"),
                                report_from_geoid_counts(counts, inputs.baselines, "States"))


def report_version_diff(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """Per distinct base area of ``level``: each count with the current products minus that with
    the previous ones, to review a delivery before publishing it."""
    return change_between_products(report_inputs(spark, tables_dir).customers, landed.read_table(spark, tables_dir, "products_previous"),
                                   landed.products(spark, tables_dir), landed.area_baselines(spark, tables_dir), level)


def versioned_tier_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job for the previous and the current data version, in every output form.

    Each version's five reports are written as one CSV file, as a CSV folder per state and
    as a table, under names that hold the version, so runs replace only their own outputs.
    Returns the stored tables of both versions, stacked.
    """
    out_dir = out_dir or fresh_dir(spark, "versioned-reports")
    results = []
    for version, suffix in (("previous", "_previous"), ("current", "")):
        customers = actual_customers(landed.read_table(spark, tables_dir, "customer_locations" + suffix)).select("customer_id", "GEOID")
        products = landed.read_table(spark, tables_dir, "products" + suffix).select(*PRODUCT_REPORT_COLUMNS)
        kept = f"{out_dir}/inputs/{version}"
        inputs = ReportInputs(store(customers, f"{kept}/customers", mode="overwrite"), store(products, f"{kept}/products", mode="overwrite"),
                              landed.area_baselines(spark, tables_dir))
        reports = store(all_level_reports(inputs), f"{out_dir}/{version}/all_levels", mode="overwrite")
        for level in LEVELS:
            name = f"{out_dir}/{version}/{report_file_name(level, version=version)[:-len('.csv')]}"
            export_report(reports.where(F.col("level") == level).drop("level"), f"{name}.csv", f"{name}_ByState.csv", f"{name}.parquet")
            table = spark.read.parquet(f"{name}.parquet")
            results.append(table.select(F.lit(version).alias("version"), F.lit(level).alias("level"), *table.columns))
    return reduce(DataFrame.unionByName, results)


def clean_tier_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole national job on repaired inputs, each customer counted once where they live now.

    Customer rows whose keys can't be repaired are stored under ``quarantine`` in ``out_dir`` as
    they landed, with the reasons; the five reports are written beside it and returned stacked.
    """
    out_dir = out_dir or fresh_dir(spark, "clean-reports")
    repaired = with_repaired_keys(landed.customer_locations(spark, tables_dir))
    store(unusable_rows(repaired), f"{out_dir}/quarantine", mode="overwrite")
    products = with_trimmed_ids(landed.products(spark, tables_dir).select(*PRODUCT_REPORT_COLUMNS))
    inputs = ReportInputs(current_customers(repaired), products, landed.area_baselines(spark, tables_dir).distinct())
    return run_tier_reports(spark, inputs, out_dir)


def refresh_tier_reports(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The previous version's stored reports brought up to date with the current delivery.

    Both versions are kept under ``store_dir``, where a repeated run finds them.  The current
    reports are written as one CSV file for each level and returned stacked, with ``changed``
    telling where any count differs from before.
    """
    store_dir = store_dir or fresh_dir(spark, "refreshed-reports")
    baselines = landed.area_baselines(spark, tables_dir)
    customers, products = [], []
    for suffix in ("_previous", ""):
        customers.append(actual_customers(landed.read_table(spark, tables_dir, landed.CUSTOMER_LOCATIONS + suffix)).select("customer_id", "GEOID"))
        products.append(landed.read_table(spark, tables_dir, landed.PRODUCTS + suffix).select(*PRODUCT_REPORT_COLUMNS))
    added = F.lit(1).alias("change")
    refresh_reports(spark, store_dir, "previous", customers[0].select("*", added), products[0].select("*", added), baselines)
    reports = refresh_reports(spark, store_dir, "current", delivery(*customers), delivery(*products), baselines, since="previous")
    for level in LEVELS:
        write_csv_single(reports.where(F.col("level") == level).drop("level", "changed"), f"{store_dir}/{report_file_name(level)}")
    return reports


def customer_tier_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every customer's tiers with the periods in which they held, stored as a table."""
    customers = actual_customers(landed.customer_locations(spark, tables_dir))
    return store(tier_history(customers, landed.products(spark, tables_dir)), path or fresh_dir(spark, "tier-history"), mode="overwrite")


def tier_report_from_history(spark: SparkSession, tables_dir: str, history: DataFrame, level: str = "Counties",
                             cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """One level's report as it stood at ``cutoff``, from a stored history instead of the products."""
    inputs = report_inputs(spark, tables_dir)
    ranked = customer_weights(inputs.customers).join(ranks_at(history, cutoff), "customer_id", "left")
    ranked = ranked.fillna(0, [rank_column(s) for s in DEFAULT_RULES.scopes])
    return attach_counts(level_base(inputs.baselines, level), tier_counts_by(ranked, area("GEOID", level)))


def publishable_tier_counts(spark: SparkSession, tables_dir: str, min_customers: int = 10, path: str | None = None) -> DataFrame:
    """Tier counts of the finest areas with enough customers, written as one CSV file at ``path``.

    A customer counts once, in the area code of their latest row; ties go to the greatest code.
    """
    customers = actual_customers(landed.customer_locations(spark, tables_dir)).where(F.col("customer_id").isNotNull() & ascii_digits("GEOID", 15))
    latest = customers.groupBy("customer_id").agg(F.max(F.struct("updated_at", "GEOID")).alias("latest")).select("customer_id", "latest.GEOID")
    counts = finest_areas(classify(latest, landed.products(spark, tables_dir)), min_customers)
    write_csv_single(counts, path or fresh_dir(spark, "publishable-counts"))
    return counts
