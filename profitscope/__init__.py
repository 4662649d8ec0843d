"""profitscope: commerce profitability analytics on Apache Spark.

The library cleans the raw sources of an online retailer (order-line ledger,
customer-profile exports, SKU summary, monthly P&L, operations log, marketing
spend, storage rate card), joins them into an enriched fact table and computes
profit waterfalls, product contribution, cohort retention, acquisition cost
against lifetime value, savings estimates and data-quality reports.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees one lazy plan per report and chooses join strategies, pushes filters into
the Parquet scans and prunes unused columns.
"""

__version__ = "0.1.0"
