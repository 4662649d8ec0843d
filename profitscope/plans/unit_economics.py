"""The unit-economics job: monthly profit table, customer behaviour and cohorts,
channel CAC against LTV, SKU contribution, the bottom SKUs and the board figures.

The order table is found among the landed tables by its column names and
mapped onto normalised columns, as for any order export. The enriched
customer table is written once and read back by the cohort and channel
reports (a written table survives executor loss, unlike a cache).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.operators import channels as ch
from profitscope.operators import customers as cu
from profitscope.operators import finance as fi
from profitscope.operators import kpis as kp
from profitscope.operators import products as pr
from profitscope.operators import quality as qa
from profitscope.plans.inputs import CleanInputs
from profitscope.sources.sinks import write_many


def chosen_order_table(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    """Name of the table that looks most like an order table (one row per table is scored)."""
    scored = qa.detect_order_table(qa.column_catalog(spark, tables))
    return scored.filter("chosen").select("table_name").first()[0]


def run_unit_economics(spark: SparkSession, sources_folder: str, out: str) -> dict[str, str]:
    """Run the whole unit-economics job from ``sources_folder`` into folder ``out``.

    Outputs are written in three phases of independent writes, each phase
    submitted as concurrent jobs; later phases read earlier outputs back.
    """
    inp = CleanInputs(spark, sources_folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    first = fi.first_row_per_month(inp.raw.pnl_monthly)
    booked = fi.booked_marketing_rows(inp.raw.marketing_spend)
    long = fi.marketing_by_month_column(booked)
    wide = fi.marketing_pivot(long, first.select("Month"), fi.channel_columns(long))
    fees = pr.applied_storage_fees(inp.raw.sku_summary, inp.raw.storage_rates)
    tables = inp.raw.as_landed()
    orders = cu.normalize_orders(tables[chosen_order_table(spark, tables)])

    paths = write_many({
        "monthly_profitability": (fi.monthly_profitability(first, booked, fi.storage_cost_total(fees), wide),
                                  f"{out}/monthly_profitability", None),
        "customer_behavior": (cu.customer_behavior(orders), f"{out}/customer_behavior", None),
        "channel_cac_ltv": (ch.channel_cac_ltv(ch.spend_by_channel(inp.raw.marketing_spend), inp.current_profiles)
                            .orderBy(F.desc_nulls_last("LTV_to_CAC")), f"{out}/channel_cac_ltv", None),
        "sku_contribution": (pr.sku_contribution(fees), f"{out}/sku_contribution", None),
    })
    monthly, behavior, channels, contribution = (
        spark.read.parquet(paths[n])
        for n in ("monthly_profitability", "customer_behavior", "channel_cac_ltv", "sku_contribution"))

    enriched = cu.behavior_enriched_profiles(behavior, cu.unit_economics_profiles(inp.current_profiles))
    bottom10 = pr.bottom_k(contribution, 10, [F.col("ContributionProxy"), F.col("ProductID")]).select(
        F.col("rank").cast("int"), "ProductID", "Category", "ContributionProxy", "ReturnRate", "StorageBurden")
    totals = fi.period_totals(monthly)
    bottom_fifth = pr.bottom_fraction(contribution, ["ContributionProxy", "ProductID"], 0.2, parts)
    board = kp.board_metrics(totals, kp.dropped_sku_savings(bottom_fifth), ch.shifted_spend_savings(ch.best_worst_channel(channels)))
    paths.update(write_many({
        "behavior_enriched_profiles": (enriched, f"{out}/behavior_enriched_profiles", None),
        "bottom_contribution_skus": (bottom10, f"{out}/bottom_contribution_skus", None),
        "board_metrics": (board, f"{out}/board_metrics", None),
    }))

    enriched = spark.read.parquet(paths["behavior_enriched_profiles"])
    paths.update(write_many({
        "cohort_summary": (cu.cohort_summary(enriched).orderBy("CohortMonth"), f"{out}/cohort_summary", None),
        "cohort_by_channel": (cu.cohort_by_channel(enriched).orderBy("CohortMonth", F.desc("Customers")),
                              f"{out}/cohort_by_channel", None),
    }))
    return paths


# Reference SQL: the job returns the board figures.
UNIT_ECONOMICS_BUILD_SQL = kp.BOARD_METRICS_SQL
