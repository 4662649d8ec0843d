"""The monthly purchasing forecast: next month's unit sales per product, and how good such forecasts were lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitscope.operators import demand


def run_forecast(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the forecasts to ``out``; returns those of the tested months and of the coming one.

    ``coming_month`` holds what purchasing needs, ``tested_months`` the forecasts
    of the last months with what was sold, and ``errors`` one row that compares
    them with repeating the previous month.
    """
    demand.monthly_units(lines).write.parquet(f"{out}/monthly_units")
    products = spark.read.parquet(f"{out}/monthly_units")
    demand.forecast_units(products, demand.best_weight(products)).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    forecasts.filter("ActualUnits is null").select("ProductID", "Month", "ForecastUnits").write.parquet(f"{out}/coming_month")
    demand.forecast_errors(forecasts).write.parquet(f"{out}/errors")
    return forecasts.select("ProductID", "Month", "ForecastUnits", "ActualUnits")
