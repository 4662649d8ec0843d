"""Report plans: each function takes a session and a landing folder of raw
sources and returns the report as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in :mod:`profitscope.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.ml import calibration as mlcal
from profitscope.ml import returns as mlret
from profitscope.ml import segments as mlseg
from profitscope.operators import approx as ap
from profitscope.operators import campaigns as ca
from profitscope.operators import channels as ch
from profitscope.operators import cleaning as c
from profitscope.operators import customers as cu
from profitscope.operators import demand as de
from profitscope.operators import finance as fi
from profitscope.operators import history as hi
from profitscope.operators import kpis as kp
from profitscope.operators import ledger_reports as lr
from profitscope.operators import orders as od
from profitscope.operators import products as pr
from profitscope.operators import quality as qa
from profitscope.operators import reconciliation as rc
from profitscope.operators import subtotals as st
from profitscope.operators.enrichment import master_null_counts
from profitscope.plans import forecast as fc
from profitscope.plans import incremental as inc
from profitscope.plans import month_end as me
from profitscope.plans import star_schema as ss
from profitscope.plans import track_a as ta
from profitscope.plans import unit_economics as ue
from profitscope.plans import warehouse as wh
from profitscope.plans.inputs import CleanInputs
from profitscope.session import work_dir
from profitscope.sources import sinks


def _inputs(spark: SparkSession, folder: str) -> CleanInputs:
    return CleanInputs(spark, folder)


# --------------------------------------------------------------------------- clean tables


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ledger


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).profiles


def clean_sku(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).sku


def clean_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).pnl


def clean_ops_log(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ops


def clean_marketing(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).marketing


def clean_rate_card(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).rate_card


def enriched_master(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).master


def join_quality(spark: SparkSession, folder: str) -> DataFrame:
    return master_null_counts(_inputs(spark, folder).master_without_log)


# --------------------------------------------------------------------------- customers


def customers_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customers_by_channel_month(_inputs(spark, folder).lines_with_customers).orderBy(
        "Month", "AcqChannel"
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cu.cohort_retention(_inputs(spark, folder).valid_lines)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    lines = _inputs(spark, folder).valid_lines
    last = lines.agg(F.max("Month").alias("Month"))
    return cu.retention_curve(cu.cohort_retention(lines), last)


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    retention = cu.cohort_retention(_inputs(spark, folder).valid_lines)
    max_offset = retention.agg(F.max("MonthsLater")).first()[0] or 0
    return cu.retention_matrix(retention, int(max_offset)).orderBy("CohortMonth")


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cu.normalize_orders(_inputs(spark, folder).raw.ledger_lines)


def customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customer_behavior(cu.normalize_orders(_inputs(spark, folder).raw.ledger_lines))


def _behavior_enriched(inp: CleanInputs) -> DataFrame:
    behavior = cu.customer_behavior(cu.normalize_orders(inp.raw.ledger_lines))
    return cu.behavior_enriched_profiles(behavior, cu.unit_economics_profiles(inp.current_profiles))


def behavior_enriched_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _behavior_enriched(_inputs(spark, folder))


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cu.cohort_summary(_behavior_enriched(_inputs(spark, folder))).orderBy("CohortMonth")


def cohort_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return cu.cohort_by_channel(_behavior_enriched(_inputs(spark, folder))).orderBy(
        "CohortMonth", F.desc("Customers"), "AcquisitionChannel"
    )


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return cu.customer_360(inp.ledger_lines, inp.current_profiles)


def ltv_realization_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return cu.ltv_realization_by_channel(cu.realized_revenue_points(inp.current_profiles, inp.ledger_lines))


def monthly_cac(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return cu.monthly_cac(inp.marketing, cu.cohort_by_channel(_behavior_enriched(inp)))


# --------------------------------------------------------------------------- finance


def monthly_operating_profit(spark: SparkSession, folder: str) -> DataFrame:
    return fi.monthly_operating_profit(_inputs(spark, folder).raw.pnl_monthly)


def pnl_labor_sum_collapse(spark: SparkSession, folder: str) -> DataFrame:
    return fi.pnl_labor_sum_collapse(_inputs(spark, folder).raw.pnl_monthly)


def _storage_total(inp: CleanInputs) -> DataFrame:
    return fi.storage_cost_total(pr.applied_storage_fees(inp.raw.sku_summary, inp.raw.storage_rates))


def storage_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    first = fi.first_row_per_month(inp.raw.pnl_monthly).select("Month", "GrossRevenue")
    return fi.allocate_storage_cost(first, _storage_total(inp)).select(
        "Month", "GrossRevenue", "EstimatedWarehouseStorageCost"
    )


def _monthly(inp: CleanInputs, wide: bool = False) -> DataFrame:
    first = fi.first_row_per_month(inp.raw.pnl_monthly)
    booked = fi.booked_marketing_rows(inp.raw.marketing_spend)
    wide_spend = None
    if wide:
        long = fi.marketing_by_month_column(booked)
        wide_spend = fi.marketing_pivot(long, first.select("Month"), fi.channel_columns(long))
    return fi.monthly_profitability(first, booked, _storage_total(inp), wide_spend)


MONTHLY_PROFITABILITY_COLUMNS = [
    "Month", "GrossRevenue", "TotalCOGS", "ActualNetRevenue", "MonthlyLaborCost", "WarehouseRent",
    "MarketingSpend", "EstimatedWarehouseStorageCost", "EBITDA_Proxy", "EBITDA_Proxy_MarginPct",
]


def monthly_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(_inputs(spark, folder)).select(*MONTHLY_PROFITABILITY_COLUMNS).orderBy("Month")


def monthly_profitability_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly profit table as written, with one Marketing_<channel> column per channel."""
    return _monthly(_inputs(spark, folder), wide=True).orderBy("Month")


def marketing_channel_pivot(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    long = fi.marketing_by_month_column(fi.booked_marketing_rows(inp.raw.marketing_spend))
    months = fi.first_row_per_month(inp.raw.pnl_monthly).select("Month")
    return fi.marketing_channel_pivot_long(long, months)


def _period_totals(inp: CleanInputs) -> DataFrame:
    return fi.period_totals(_monthly(inp))


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _period_totals(_inputs(spark, folder))


def cost_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return fi.cost_ranking(fi.first_row_per_month(_inputs(spark, folder).raw.pnl_monthly))


def loss_making_months(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return fi.loss_making_months(inp.pnl, _monthly(inp))


# --------------------------------------------------------------------------- products


def sku_performance(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return pr.sku_performance(inp.ledger_lines, inp.sku).orderBy(F.desc("TotalRevenue"), "ProductID", "Category")


def negative_margin_skus(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return pr.negative_margin_skus(pr.sku_performance(inp.ledger_lines, inp.sku))


def _contribution(inp: CleanInputs) -> DataFrame:
    return pr.sku_contribution(pr.applied_storage_fees(inp.raw.sku_summary, inp.raw.storage_rates))


def sku_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return _contribution(_inputs(spark, folder))


def bottom_contribution_skus(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    top = pr.bottom_k(_contribution(_inputs(spark, folder)), k, [F.col("ContributionProxy"), F.col("ProductID")])
    return top.select(F.col("rank").cast("int").alias("rank"), "ProductID", "Category", "ContributionProxy",
                      "ReturnRate", "StorageBurden")


def _bottom_fifth(spark: SparkSession, inp: CleanInputs) -> DataFrame:
    """Finding the cut takes several passes, so the contribution table is worked out once and written."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{work_dir(spark, 'sku_contribution', fresh=True)}/contribution"
    _contribution(inp).write.parquet(path)
    return pr.bottom_fraction(spark.read.parquet(path), ["ContributionProxy", "ProductID"], 0.2, parts)


def bottom_fifth_skus(spark: SparkSession, folder: str) -> DataFrame:
    return _bottom_fifth(spark, _inputs(spark, folder)).select(
        "ProductID", "Category", "ContributionProxy", "StorageBurden", "ReturnLossProxy"
    )


def sku_rationalization_savings(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return kp.sku_rationalization_savings(_bottom_fifth(spark, inp), _period_totals(inp))


def dead_stock_skus(spark: SparkSession, folder: str) -> DataFrame:
    return pr.dead_stock_skus(_inputs(spark, folder).sku)


def dead_stock_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return pr.dead_stock_threshold_sweep(_inputs(spark, folder).sku)


def high_return_skus(spark: SparkSession, folder: str) -> DataFrame:
    return pr.high_return_skus(_inputs(spark, folder).sku).withColumn("rank", F.col("rank").cast("int"))


def top_category_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return pr.top_category_by_revenue(_inputs(spark, folder).sku)


# --------------------------------------------------------------------------- channels


def _channels(inp: CleanInputs) -> DataFrame:
    return ch.channel_cac_ltv(ch.spend_by_channel(inp.raw.marketing_spend), inp.current_profiles)


def channel_cac_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return _channels(_inputs(spark, folder)).orderBy(F.desc_nulls_last("LTV_to_CAC"), "Channel")


def best_worst_channel(spark: SparkSession, folder: str) -> DataFrame:
    return ch.best_worst_channel(_channels(_inputs(spark, folder)))


def _channel_savings(inp: CleanInputs) -> DataFrame:
    return ch.channel_reallocation_savings(ch.best_worst_channel(_channels(inp)), _period_totals(inp))


def channel_reallocation_savings(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_savings(_inputs(spark, folder))


def reallocation_lift(spark: SparkSession, folder: str) -> DataFrame:
    return ch.reallocation_lift(ch.best_worst_channel(_channels(_inputs(spark, folder))))


def channel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ch.channel_scorecard(inp.lines_with_customers, inp.marketing)


def board_metrics(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    channel_savings = ch.shifted_spend_savings(ch.best_worst_channel(_channels(inp)))
    return kp.board_metrics(_period_totals(inp), kp.dropped_sku_savings(_bottom_fifth(spark, inp)), channel_savings)


# --------------------------------------------------------------------------- executive


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    operating = fi.monthly_operating_profit(inp.raw.pnl_monthly)
    return kp.executive_kpis(inp.raw.pnl_monthly, operating, inp.sku, inp.current_profiles)


def best_worst_month(spark: SparkSession, folder: str) -> DataFrame:
    return kp.best_worst_month(fi.monthly_operating_profit(_inputs(spark, folder).raw.pnl_monthly))


def top_channels_regions_by_profiles(spark: SparkSession, folder: str) -> DataFrame:
    out = kp.top_channels_regions_by_profiles(_inputs(spark, folder).current_profiles)
    return out.withColumn("rank", F.col("rank").cast("int"))


# --------------------------------------------------------------------------- quality and reconciliation


def rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _inputs(spark, folder).raw
    return qa.rejection_counts(raw.ledger_lines, raw.profile_records, raw.marketing_spend, raw.ops_log_lines)


def _written_tables(inp: CleanInputs) -> dict[str, DataFrame]:
    """The tables whose rows are counted; the long log text is left out, as it would only be carried along."""
    return {
        **inp.raw.all(),
        "clean_ledger": inp.ledger_lines, "clean_profiles": inp.profiles, "clean_sku": inp.sku,
        "clean_pnl": inp.pnl, "clean_ops_log": inp.ops, "clean_marketing": inp.marketing,
        "clean_rate_card": inp.rate_card, "enriched_master": inp.master_without_log,
    }


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return qa.table_row_counts(_written_tables(_inputs(spark, folder)))


def detect_order_table(spark: SparkSession, folder: str) -> DataFrame:
    return qa.detect_order_table(qa.column_catalog(spark, _inputs(spark, folder).raw.as_landed()))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_line_report(_inputs(spark, folder).raw.ledger_lines)


def ledger_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return qa.ledger_quarantine(_inputs(spark, folder).raw.ledger_lines)


def month_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return qa.month_gap_report(inp.valid_lines, inp.raw.pnl_monthly, inp.ops, inp.marketing).orderBy("Month")


def labor_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return rc.labor_reconciliation(inp.ops, inp.raw.pnl_monthly)


def rate_card_fee_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return rc.rate_card_fee_reconciliation(inp.sku, inp.rate_card)


def ledger_pnl_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return rc.ledger_pnl_reconciliation(inp.ledger_lines, fi.first_row_per_month(inp.raw.pnl_monthly))


def sku_summary_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return rc.sku_summary_ledger_reconciliation(inp.sku, inp.ledger_lines)


def region_month_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return lr.region_month_profitability(_inputs(spark, folder).ledger_lines)


def shipping_provider_costs(spark: SparkSession, folder: str) -> DataFrame:
    return lr.shipping_provider_costs(_inputs(spark, folder).ledger_lines)


def category_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return lr.category_return_rates(_inputs(spark, folder).ledger_lines)


def late_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return lr.late_arrival_monitor(_inputs(spark, folder).ledger_lines)


def supervisor_ops_summary(spark: SparkSession, folder: str) -> DataFrame:
    valid = c.parse_ops_lines(_inputs(spark, folder).raw.ops_log_lines).filter("valid")
    return lr.supervisor_ops_summary(valid)


def marketing_channel_share(spark: SparkSession, folder: str) -> DataFrame:
    return lr.marketing_channel_share(_inputs(spark, folder).marketing)


def transaction_log_events(spark: SparkSession, folder: str) -> DataFrame:
    return lr.transaction_log_events(_inputs(spark, folder).ledger)


def fulfilment_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    raw = _inputs(spark, folder).raw.ledger_lines
    return lr.fulfilment_lead_times(c.clean_ledger(raw, keep_log=False, from_log=lr.fulfilment_times()))


# --------------------------------------------------------------------------- campaigns


def bundle_candidates(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ca.bundle_candidates(inp.ledger_lines, inp.sku)


def cac_payback(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ca.cac_payback(inp.marketing, inp.ledger_lines, cu.unit_economics_profiles(inp.current_profiles))


def winback_targets(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ca.winback_targets(inp.ledger_lines, inp.profiles)


# --------------------------------------------------------------------------- approximate and learned


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ap.approx_distinct_customers_by_month(inp.valid_lines, c.valid_line_digests(inp.raw.ledger_lines))


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_line_revenue_quantiles(_inputs(spark, folder).ledger_lines)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return ap.top_products(_inputs(spark, folder).ledger_lines)


def ltv_calibration_fit(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return mlcal.ltv_calibration_fit(cu.realized_revenue_points(inp.current_profiles, inp.ledger_lines))


def return_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write the features once, fit on lines before 2024-01, save the model and the scored lines, return the scores."""
    out = work_dir(spark, "return_propensity", fresh=True)
    mlret.return_features(_inputs(spark, folder).master_without_log).write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    model = mlret.fit_return_model(features)
    model.write().overwrite().save(f"{out}/model")
    mlret.score_returns(model, features).write.mode("overwrite").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return mlseg.rfm_segments(mlseg.rfm_values(_inputs(spark, folder).ledger_lines))


# --------------------------------------------------------------------------- composite jobs


def track_a_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job into the shared work folder; return the written master."""
    out = work_dir(spark, "track_a_etl", fresh=True)
    ta.run_track_a(spark, folder, out)
    return ta.track_a_master(spark, out)


def unit_economics_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the unit-economics job into the shared work folder; return the board figures."""
    out = work_dir(spark, "unit_economics_build", fresh=True)
    paths = ue.run_unit_economics(spark, folder, out)
    return spark.read.parquet(paths["board_metrics"])


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the warehouse tables in the shared work folder; return their row counts."""
    return wh.load_warehouse(spark, folder, work_dir(spark, "warehouse", fresh=True))


def master_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched master as JSON lines to the shared work folder; return the records."""
    path = sinks.write_json_records(_inputs(spark, folder).master, f"{work_dir(spark, 'master_json_export', fresh=True)}/master")
    return sinks.read_json_records(spark, path)


# --------------------------------------------------------------------------- incremental loads


def ledger_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean ledger in quarterly extraction increments into the shared work folder."""
    raw = _inputs(spark, folder).raw.ledger_lines
    target = work_dir(spark, "ledger_incremental_load", fresh=True)
    inc.load_ledger_increments(spark, raw, target, inc.extraction_bounds(raw, "quarter"))
    return inc.loaded_ledger(spark, target).select(
        "OrderID", "OrderDate", "CustomerID", "ProductID", "Month", "LineRevenue", "LineMargin", "ExtractedAt")


def profile_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the profile exports week by week into a current table in the shared work folder."""
    raw = _inputs(spark, folder).raw.profile_records
    root = work_dir(spark, "profile_snapshot_upsert", fresh=True)
    inc.upsert_profiles_by_period(spark, raw, root, period="week")
    return inc.profile_snapshot(spark, root)


def return_risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return lr.return_risk_calibration(_inputs(spark, folder).lines_with_customers).orderBy("RiskBand")


def category_margin_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return lr.category_margin_waterfall(_inputs(spark, folder).ledger_lines).orderBy("CategoryKey")


# --------------------------------------------------------------------------- history, orders and demand


def profile_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile versions to the shared work folder; return the lines with the version that held."""
    inp = _inputs(spark, folder)
    path = f"{work_dir(spark, 'profile_at_order_time', fresh=True)}/versions"
    hi.profile_versions(inp.raw.profile_records).write.parquet(path)
    return hi.profile_at_order_time(inp.ledger_lines, spark.read.parquet(path))


def margin_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return st.margin_subtotals(_inputs(spark, folder).ledger_lines)


def category_customer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Store a customer summary per month and category in the shared work folder; answer from those alone."""
    path = f"{work_dir(spark, 'category_customers', fresh=True)}/summaries"
    st.customer_summaries(c.valid_ledger_lines(_inputs(spark, folder).raw.ledger_lines, "Category")).write.parquet(path)
    return st.category_customer_overlap(spark.read.parquet(path))


def shopping_trips(spark: SparkSession, folder: str) -> DataFrame:
    return od.shopping_trips(_inputs(spark, folder).ledger_lines)


def repeat_purchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return od.repeat_purchase_curve(inp.valid_lines, inp.profiles).orderBy("AcqChannel", "DaysLater")


def picking_burden(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return od.picking_burden(inp.ledger_lines, inp.sku).orderBy("Month")


def unusual_sales_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return de.unusual_sales_weeks(_inputs(spark, folder).valid_lines)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast unit sales per product into the shared work folder; return the forecasts."""
    return fc.run_forecast(spark, _inputs(spark, folder).ledger_lines, work_dir(spark, "demand_forecast", fresh=True))


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close all months of the ledger in the shared work folder; return the books."""
    lines = _inputs(spark, folder).ledger_lines
    books = f"{work_dir(spark, 'month_end_close', fresh=True)}/books"
    me.close_months(spark, lines, books, through="9999-12")
    return me.closed_books(spark, books)


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the analytics database in the shared work folder; return monthly sales from its tables."""
    inp = _inputs(spark, folder)
    ss.build_star_schema(spark, inp.ledger_lines, hi.profile_versions(inp.raw.profile_records), inp.sku, work_dir(spark, "star_schema", fresh=True))
    return ss.monthly_sales(spark)
