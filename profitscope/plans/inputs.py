"""Clean inputs shared by the report plans, built lazily from one landing folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from profitscope.operators import cleaning as c
from profitscope.operators.enrichment import enrich_customers, enriched_master
from profitscope.sources.raw import RawSources


class CleanInputs:
    """Clean tables derived from the raw sources of ``folder``.

    Nothing is computed until a report asks for a table; each property is a
    lazy plan that Catalyst optimises together with the report built on it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw = RawSources(spark, folder)

    @cached_property
    def ledger(self) -> DataFrame:
        return c.clean_ledger(self.raw.ledger_lines)

    @cached_property
    def ledger_lines(self) -> DataFrame:
        """Clean lines without the transaction-log text (for reports that do not read it)."""
        return c.clean_ledger(self.raw.ledger_lines, keep_log=False)

    @cached_property
    def valid_lines(self) -> DataFrame:
        """Valid lines with copies kept, for reports over distinct values only."""
        return c.valid_ledger_lines(self.raw.ledger_lines)

    @cached_property
    def current_profiles(self) -> DataFrame:
        return c.current_profiles(self.raw.profile_records)

    @cached_property
    def profiles(self) -> DataFrame:
        return c.clean_profiles(self.raw.profile_records)

    @cached_property
    def sku(self) -> DataFrame:
        return c.clean_sku(self.raw.sku_summary)

    @cached_property
    def pnl(self) -> DataFrame:
        return c.clean_pnl(self.raw.pnl_monthly)

    @cached_property
    def ops(self) -> DataFrame:
        return c.clean_ops_log(self.raw.ops_log_lines)

    @cached_property
    def marketing(self) -> DataFrame:
        return c.clean_marketing(self.raw.marketing_spend)

    @cached_property
    def rate_card(self) -> DataFrame:
        return c.clean_rate_card(self.raw.storage_rates)

    @cached_property
    def master(self) -> DataFrame:
        return enriched_master(self.ledger, self.profiles, self.sku)

    @cached_property
    def master_without_log(self) -> DataFrame:
        return enriched_master(self.ledger_lines, self.profiles, self.sku)

    @cached_property
    def lines_with_customers(self) -> DataFrame:
        """Clean lines (no log text) with the customer attributes only."""
        return enrich_customers(self.ledger_lines, self.profiles)


def clean_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven clean tables of a landing folder, as lazy DataFrames keyed by output name."""
    inp = CleanInputs(spark, folder)
    return {
        "clean_ledger": inp.ledger, "clean_profiles": inp.profiles, "clean_sku": inp.sku, "clean_pnl": inp.pnl,
        "clean_ops_log": inp.ops, "clean_marketing": inp.marketing, "clean_rate_card": inp.rate_card,
    }
