"""Explicit schemas of the seven raw sources and a loader for a folder of them.

The sources are landed as Parquet exactly as received: nothing is cleaned,
deduplicated or typed beyond what the exporting system wrote. Reading with an
explicit schema keeps the jobs independent of schema inference and lets
Catalyst prune columns and push filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

LEDGER_SCHEMA = _schema(
    ("OrderID", S), ("OrderDate", S), ("CustomerID", S), ("ProductID", S), ("Category", S),
    ("Region", S), ("Quantity", L), ("SellingPrice", D), ("CostPrice", D), ("ShippingCost", D),
    ("PaymentProcessingFee", D), ("ShippingProvider", S), ("ReturnFlag", L),
    ("Transaction_Log", S), ("ExtractedAt", T),
)
PROFILE_SCHEMA = _schema(("profile_key", S), ("payload", S), ("exported_at", T))
SKU_SCHEMA = _schema(
    ("ProductID", S), ("Category", S), ("Color", S), ("EcoFriendly", S), ("TotalRevenue", S),
    ("TotalUnitsSold", S), ("GrossMarginPct", S), ("AverageDaysInInventory", S),
    ("ReturnRate", S), ("StorageCostPerUnit", S),
)
PNL_SCHEMA = _schema(
    ("Month", S), ("GrossRevenue", D), ("TotalCOGS", D), ("TotalDiscounts", D),
    ("TotalShipping", D), ("TotalPaymentFees", D), ("ActualNetRevenue", D),
    ("MonthlyLaborCost", D), ("WarehouseRent", D), ("SourceLine", L),
)
OPS_LOG_SCHEMA = _schema(("source_file", S), ("line_no", L), ("line", S))
MARKETING_SCHEMA = _schema(("Month", S), ("Channel", S), ("AdSpend", D))
RATE_CARD_SCHEMA = _schema(
    ("Category", S), ("Handling_Type", S), ("Monthly_Storage_Fee_Per_Unit", D)
)

RAW_SCHEMAS: dict[str, StructType] = {
    "ledger_lines": LEDGER_SCHEMA,
    "profile_records": PROFILE_SCHEMA,
    "sku_summary": SKU_SCHEMA,
    "pnl_monthly": PNL_SCHEMA,
    "ops_log_lines": OPS_LOG_SCHEMA,
    "marketing_spend": MARKETING_SCHEMA,
    "storage_rates": RATE_CARD_SCHEMA,
}

# Money columns of the P&L, in waterfall order.
PNL_MONEY_COLUMNS = [
    "GrossRevenue", "TotalCOGS", "TotalDiscounts", "TotalShipping", "TotalPaymentFees",
    "ActualNetRevenue", "MonthlyLaborCost", "WarehouseRent",
]


def raw_path(folder: str, name: str) -> str:
    """Where a landing folder holds raw table ``name`` (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` of a landing folder."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(folder, name))


class RawSources:
    """The seven raw tables of one landing folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @cached_property
    def ledger_lines(self) -> DataFrame:
        return self.table("ledger_lines")

    @cached_property
    def profile_records(self) -> DataFrame:
        return self.table("profile_records")

    @cached_property
    def sku_summary(self) -> DataFrame:
        return self.table("sku_summary")

    @cached_property
    def pnl_monthly(self) -> DataFrame:
        return self.table("pnl_monthly")

    @cached_property
    def ops_log_lines(self) -> DataFrame:
        return self.table("ops_log_lines")

    @cached_property
    def marketing_spend(self) -> DataFrame:
        return self.table("marketing_spend")

    @cached_property
    def storage_rates(self) -> DataFrame:
        return self.table("storage_rates")

    def as_landed(self) -> dict[str, DataFrame]:
        """All tables with the columns that their files really have."""
        return {name: self.spark.read.parquet(raw_path(self.folder, name)) for name in RAW_SCHEMAS}

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_SCHEMAS}
