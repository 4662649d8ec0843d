"""Cleaning of the seven raw sources.

Each function takes one raw table and returns its clean form. The rules are
the retailer's: exact duplicate export rows count once, unparseable values
become null, and lines without a customer or an order date are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.functions import (
    exact_sum,
    month_key,
    normalize_customer_id,
    null_if_token,
    parse_decimal,
    parse_order_time,
    parse_whole,
    strip_ws,
    title_case,
    zero_sum,
)
from profitscope.functions.text import row_digest
from profitscope.operators import sqltext as q
from profitscope.sources.raw import LEDGER_SCHEMA, PNL_MONEY_COLUMNS

# --------------------------------------------------------------------------- ledger

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
CLEAN_LEDGER_COLUMNS = LEDGER_COLUMNS + ["Month", "LineRevenue", "LineCOGS", "LineMargin"]


def line_financials(df: DataFrame) -> DataFrame:
    """Revenue, cost of goods and margin of each order line (a null operand gives null).

    Returns and discounts are not deducted; the margin only subtracts shipping
    and payment fees from revenue less cost of goods.
    """
    revenue = F.col("Quantity") * F.col("SellingPrice")
    cogs = F.col("Quantity") * F.col("CostPrice")
    return df.withColumns(
        {
            "LineRevenue": revenue,
            "LineCOGS": cogs,
            "LineMargin": revenue - cogs - F.col("ShippingCost") - F.col("PaymentProcessingFee"),
        }
    )


def ledger_validity(df: DataFrame) -> tuple[Column, Column]:
    """Normalised customer id and parsed order time of raw ledger rows."""
    return normalize_customer_id("CustomerID"), parse_order_time("OrderDate")


def line_digest(ledger: DataFrame) -> Column:
    """32 bytes that stand for a whole raw ledger line."""
    return F.unhex(row_digest(ledger, LEDGER_COLUMNS, long_texts=("Transaction_Log",)))


def clean_ledger(ledger: DataFrame, keep_log: bool = True, from_log: dict[str, Column] | None = None) -> DataFrame:
    """Clean order lines: one row per distinct valid raw line, with month and financials.

    Exact duplicate rows count once. Rows whose customer id normalises to null
    or whose order date is not a valid time are dropped (the filter runs before
    the deduplication so dropped rows never reach the shuffle).

    With ``keep_log=False`` the long ``Transaction_Log`` text is replaced by its
    SHA-256 digest for the deduplication and then dropped, so reports that do
    not need it shuffle a digest per line instead of the whole text. ``from_log``
    names columns to work out from the log before it is dropped.
    """
    from_log = from_log or {}
    customer, order_time = ledger_validity(ledger)
    valid = ledger.filter(customer.isNotNull() & order_time.isNotNull())
    if keep_log:
        distinct = valid.distinct()
    else:
        others = [c for c in LEDGER_COLUMNS if c != "Transaction_Log"]
        distinct = (
            valid.select(*others, F.unhex(F.sha2(F.col("Transaction_Log"), 256)).alias("_log_digest"),
                         *[c.alias(name) for name, c in from_log.items()])
            .distinct()
            .drop("_log_digest")
        )
    out = distinct.withColumns(
        {"CustomerID": normalize_customer_id("CustomerID"), "OrderDate": parse_order_time("OrderDate")}
    ).withColumn("Month", month_key("OrderDate"))
    out = line_financials(out)
    cols = CLEAN_LEDGER_COLUMNS if keep_log else [c for c in CLEAN_LEDGER_COLUMNS if c != "Transaction_Log"]
    return out.select(*cols, *from_log)


def rejected_ledger(ledger: DataFrame) -> DataFrame:
    """Distinct raw ledger rows that the clean ledger leaves out: no customer or no valid order time."""
    customer, order_time = ledger_validity(ledger)
    return ledger.filter(customer.isNull() | order_time.isNull()).distinct()


def valid_ledger_lines(ledger: DataFrame, *more: str) -> DataFrame:
    """Valid ledger lines with customer, order time, month and any ``more`` columns, without removing copies.

    For reports over sets of values (which customers bought in which month)
    exact copies cannot change the result, so they skip the full-row
    deduplication shuffle of :func:`clean_ledger`.
    """
    customer, order_time = ledger_validity(ledger)
    out = ledger.select(customer.alias("CustomerID"), order_time.alias("OrderDate"), "OrderID", "ProductID", *more)
    return out.filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull()).withColumn(
        "Month", month_key("OrderDate"))


def valid_line_digests(ledger: DataFrame) -> DataFrame:
    """Month and digest of every distinct valid line, to count lines with little to shuffle."""
    customer, order_time = ledger_validity(ledger)
    valid = ledger.filter(customer.isNotNull() & order_time.isNotNull())
    return valid.select(month_key(order_time).alias("Month"), line_digest(ledger).alias("Digest")).distinct()


def ledger_drop_counts(ledger: DataFrame) -> DataFrame:
    """One row: raw rows, distinct rows, and distinct rows dropped for null customer or date."""
    customer, order_time = ledger_validity(ledger)
    others = [c for c in LEDGER_COLUMNS if c != "Transaction_Log"]
    flagged = ledger.select(*others, F.sha2(F.col("Transaction_Log"), 256).alias("_log_digest"),
                            (customer.isNull() | order_time.isNull()).alias("_bad"))
    distinct = flagged.distinct()
    raw = ledger.agg(F.count(F.lit(1)).alias("raw_rows"))
    dist = distinct.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_bad")).alias("dropped_rows"),
    )
    return raw.crossJoin(dist)


CLEAN_LEDGER_CTE = f"""
ledger_distinct AS (SELECT DISTINCT * FROM ledger_lines),
clean_ledger_base AS (
  SELECT OrderID, {q.order_time('OrderDate')} AS OrderDate, {q.customer_id('CustomerID')} AS CustomerID,
         ProductID, Category, Region, Quantity, SellingPrice, CostPrice, ShippingCost,
         PaymentProcessingFee, ShippingProvider, ReturnFlag, Transaction_Log, ExtractedAt
  FROM ledger_distinct),
clean_ledger AS (
  SELECT *, strftime(OrderDate, '%Y-%m') AS Month,
         Quantity * SellingPrice AS LineRevenue,
         Quantity * CostPrice AS LineCOGS,
         Quantity * SellingPrice - Quantity * CostPrice - ShippingCost - PaymentProcessingFee AS LineMargin
  FROM clean_ledger_base WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL)"""

CLEAN_LEDGER_SQL = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM clean_ledger"

# --------------------------------------------------------------------------- profiles

PROFILE_PREFIX = "usr_profile_"

# Every attribute any job takes from a profile, with its path and type.
PROFILE_ATTRIBUTES: dict[str, tuple[str, str]] = {
    "utm_medium": ("acquisition_telemetry.source.utm_medium", "string"),
    "primary_device": ("acquisition_telemetry.hardware.primary_device", "string"),
    "macro_region": ("account_details.geo_segmentation.macro_region", "string"),
    "micro_zone": ("account_details.geo_segmentation.micro_zone", "string"),
    "primary_goal": ("account_details.preferences.primary_goal", "string"),
    "tier": ("financial_metrics_v2.status.tier", "string"),
    "reward_points": ("financial_metrics_v2.status.reward_points", "bigint"),
    "projected_ltv": ("financial_metrics_v2.projected_ltv_at_signup_usd", "double"),
}


def parse_profiles(profile_records: DataFrame) -> DataFrame:
    """Parse each export row; adds ``valid`` and the flattened attributes.

    ``valid`` is false when the payload is not one JSON object (for example a
    truncated export, or an object with text after it). A section of an odd kind
    gives null attributes. ``fraud_lock_state`` is ``true``, ``false``, ``null``
    (explicit JSON null) or ``absent``.
    """
    # As the only element of a list: anything behind the object breaks the list or adds to it.
    parsed = profile_records.withColumn("_p", F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))))

    def at(path: str, kind: str = "string") -> Column:
        return F.try_variant_get("_p", f"$[0]{path}", kind)

    risk = ".financial_metrics_v2.risk_factors"
    lock = at(f"{risk}.fraud_lock", "variant")
    attrs = {name: at(f".{path}").try_cast(dtype) for name, (path, dtype) in PROFILE_ATTRIBUTES.items()}
    return parsed.select(
        "profile_key",
        "payload",
        "exported_at",
        (at("", "map<string,variant>").isNotNull() & F.try_variant_get("_p", "$[1]", "variant").isNull()).alias("valid"),
        *[c.alias(n) for n, c in attrs.items()],
        at(f"{risk}.return_rate_pct").try_cast("double").alias("return_rate_pct"),
        F.when(lock.isNull(), F.lit("absent"))
        .when(F.is_variant_null(lock), F.lit("null"))
        .otherwise(F.lower(strip_ws(at(f"{risk}.fraud_lock"))))
        .alias("fraud_lock_state"),
    )


def current_profiles(profile_records: DataFrame) -> DataFrame:
    """The latest valid export of each profile key, flattened, with no fraud filter.

    Implemented as a grouped ``max_by`` rather than a window: the aggregate is
    combined map-side, so a key exported many times never gathers all its
    versions in one task. Rows tied on key and time are identical copies.
    """
    parsed = parse_profiles(profile_records).filter("valid")
    fields = ["exported_at"] + list(PROFILE_ATTRIBUTES) + ["return_rate_pct", "fraud_lock_state"]
    latest = parsed.groupBy("profile_key").agg(
        F.max_by(F.struct(*fields), "exported_at").alias("_v")
    )
    return latest.select("profile_key", "_v.*")


def newest_per(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the one with the latest ``exported_at`` (which is then dropped).

    Distinct profile keys can map to the same customer id (a key with and
    without its prefix); the newest export then stands for the customer.
    """
    others = [c for c in df.columns if c not in (key, "exported_at")]
    # The other columns decide between exports of one moment, so that the choice never varies.
    picked = df.groupBy(key).agg(F.max(F.struct("exported_at", *others)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in others])


def clean_profiles(profile_records: DataFrame) -> DataFrame:
    """Current profiles flattened into the eleven attributes, fraud-locked ones removed.

    A profile is kept when ``fraud_lock`` is false or absent and dropped when
    it is true or an explicit null. ``CustomerID`` is the key with the
    ``usr_profile_`` prefix removed; one row per customer id.
    """
    cur = current_profiles(profile_records)
    kept = cur.filter(F.col("fraud_lock_state").isin("false", "absent"))
    return newest_per(kept.select(
        "exported_at",
        F.replace(F.col("profile_key"), F.lit(PROFILE_PREFIX), F.lit("")).alias("CustomerID"),
        F.col("utm_medium").alias("AcqChannel"),
        F.col("primary_device").alias("Device"),
        F.col("macro_region").alias("MacroRegion"),
        F.col("micro_zone").alias("MicroZone"),
        F.col("primary_goal").alias("PrimaryGoal"),
        F.col("tier").alias("LoyaltyTier"),
        F.col("reward_points").alias("RewardPoints"),
        F.col("projected_ltv").alias("ProjectedLTV"),
        F.col("return_rate_pct").alias("CustomerReturnRatePct"),
    ), "CustomerID")


def fraud_locked_count(profile_records: DataFrame) -> DataFrame:
    """One row: current profiles and how many of them clean_profiles removes."""
    cur = current_profiles(profile_records)
    return cur.agg(
        F.count(F.lit(1)).alias("current_profiles"),
        F.count_if(~F.col("fraud_lock_state").isin("false", "absent")).alias("fraud_locked"),
    )


def _json_path(path: str) -> str:
    return "$." + path


_PROFILE_JSON_COLUMNS = ",\n         ".join(
    (
        f"json_extract_string(payload, '{_json_path(p)}') AS {n}"
        if t == "string"
        else f"TRY_CAST(json_extract_string(payload, '{_json_path(p)}') AS {t.upper()}) AS {n}"
    )
    for n, (p, t) in PROFILE_ATTRIBUTES.items()
)

CURRENT_PROFILES_CTE = f"""
profile_valid AS (
  SELECT * FROM profile_records
  WHERE COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, FALSE)),
profile_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_key ORDER BY exported_at DESC) AS rn
    FROM profile_valid) WHERE rn = 1),
current_profiles AS (
  SELECT profile_key, exported_at,
         {_PROFILE_JSON_COLUMNS},
         TRY_CAST(json_extract_string(payload, '$.financial_metrics_v2.risk_factors.return_rate_pct') AS DOUBLE) AS return_rate_pct,
         CASE
           WHEN json_type(payload, '$.financial_metrics_v2.risk_factors') IS DISTINCT FROM 'OBJECT'
             OR json_type(payload, '$.financial_metrics_v2.risk_factors.fraud_lock') IS NULL THEN 'absent'
           WHEN json_type(payload, '$.financial_metrics_v2.risk_factors.fraud_lock') = 'NULL' THEN 'null'
           ELSE lower(json_extract_string(payload, '$.financial_metrics_v2.risk_factors.fraud_lock'))
         END AS fraud_lock_state
  FROM profile_latest)"""

CLEAN_PROFILES_CTE = f"""{CURRENT_PROFILES_CTE},
clean_profiles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT replace(profile_key, '{PROFILE_PREFIX}', '') AS CustomerID,
           utm_medium AS AcqChannel, primary_device AS Device, macro_region AS MacroRegion,
           micro_zone AS MicroZone, primary_goal AS PrimaryGoal, tier AS LoyaltyTier,
           reward_points AS RewardPoints, projected_ltv AS ProjectedLTV,
           return_rate_pct AS CustomerReturnRatePct,
           row_number() OVER (PARTITION BY replace(profile_key, '{PROFILE_PREFIX}', '')
                              ORDER BY exported_at DESC) AS rn
    FROM current_profiles WHERE fraud_lock_state IN ('false', 'absent'))
  WHERE rn = 1)"""

CLEAN_PROFILES_SQL = f"WITH {CLEAN_PROFILES_CTE} SELECT * FROM clean_profiles"

# --------------------------------------------------------------------------- sku

DEAD_STOCK_DAYS = 60
DEAD_STOCK_MARGIN = 0.50


def parse_eco_flag(c: Column | str) -> Column:
    """Strict-but-tolerant flag: true/1/yes are true, false/0/no false, else null."""
    t = F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))
    return F.when(t.isin("true", "1", "yes"), F.lit(True)).when(t.isin("false", "0", "no"), F.lit(False))


def dead_stock_flag(days: Column, margin: Column, min_days: float = DEAD_STOCK_DAYS,
                    max_margin: float = DEAD_STOCK_MARGIN) -> Column:
    """True when days in inventory exceed ``min_days`` and margin is below ``max_margin``."""
    return F.coalesce((days > min_days) & (margin < max_margin), F.lit(False))


def clean_sku(sku_summary: DataFrame, min_days: float = DEAD_STOCK_DAYS,
              max_margin: float = DEAD_STOCK_MARGIN) -> DataFrame:
    """Typed SKU summary with inventory cost burden and the dead-stock flag.

    ``InventoryCostBurden`` multiplies the monthly storage fee per unit by the
    average days in inventory, as the retailer's own report does.
    """
    typed = sku_summary.distinct().select(
        "ProductID",
        "Category",
        null_if_token("Color").alias("Color"),
        parse_eco_flag("EcoFriendly").alias("EcoFriendly"),
        parse_decimal("TotalRevenue").alias("TotalRevenue"),
        parse_whole("TotalUnitsSold").alias("TotalUnitsSold"),
        parse_decimal("GrossMarginPct").alias("GrossMarginPct"),
        parse_whole("AverageDaysInInventory").alias("AverageDaysInInventory"),
        parse_decimal("ReturnRate").alias("ReturnRate"),
        parse_decimal("StorageCostPerUnit").alias("StorageCostPerUnit"),
    )
    return typed.withColumns(
        {
            "InventoryCostBurden": F.col("StorageCostPerUnit") * F.col("AverageDaysInInventory"),
            "IsDeadStock": dead_stock_flag(
                F.col("AverageDaysInInventory"), F.col("GrossMarginPct"), min_days, max_margin
            ),
        }
    )


CLEAN_SKU_CTE = f"""
sku_distinct AS (SELECT DISTINCT * FROM sku_summary),
clean_sku_typed AS (
  SELECT ProductID, Category,
         CASE WHEN {q.strip('Color')} NOT IN {q.NULL_TOKEN_LIST} THEN Color END AS Color,
         CASE WHEN lower({q.strip('EcoFriendly')}) IN ('true', '1', 'yes') THEN TRUE
              WHEN lower({q.strip('EcoFriendly')}) IN ('false', '0', 'no') THEN FALSE END AS EcoFriendly,
         {q.parse_decimal('TotalRevenue')} AS TotalRevenue,
         {q.parse_whole('TotalUnitsSold')} AS TotalUnitsSold,
         {q.parse_decimal('GrossMarginPct')} AS GrossMarginPct,
         {q.parse_whole('AverageDaysInInventory')} AS AverageDaysInInventory,
         {q.parse_decimal('ReturnRate')} AS ReturnRate,
         {q.parse_decimal('StorageCostPerUnit')} AS StorageCostPerUnit
  FROM sku_distinct),
clean_sku AS (
  SELECT *, StorageCostPerUnit * AverageDaysInInventory AS InventoryCostBurden,
         COALESCE(AverageDaysInInventory > {DEAD_STOCK_DAYS} AND GrossMarginPct < {DEAD_STOCK_MARGIN}, FALSE) AS IsDeadStock
  FROM clean_sku_typed)"""

CLEAN_SKU_SQL = f"WITH {CLEAN_SKU_CTE} SELECT * FROM clean_sku"

# --------------------------------------------------------------------------- P&L

WATERFALL_STEPS = [
    ("AfterCOGS", "TotalCOGS"),
    ("AfterDiscounts", "TotalDiscounts"),
    ("AfterShipping", "TotalShipping"),
    ("AfterPaymentFees", "TotalPaymentFees"),
    ("AfterLabor", "MonthlyLaborCost"),
    ("EBITDA", "WarehouseRent"),
]
RATIO_COLUMNS = [
    ("EBITDAMarginPct", "EBITDA"),
    ("DiscountRatePct", "TotalDiscounts"),
    ("COGSRatePct", "TotalCOGS"),
    ("LaborRatePct", "MonthlyLaborCost"),
]


def collapse_sum(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Sum every listed column per key (null only when all values are null)."""
    return df.groupBy(*keys).agg(*[exact_sum(c).alias(c) for c in columns])


def ebitda_waterfall(pnl: DataFrame) -> DataFrame:
    """Subtract each cost line in turn from gross revenue, down to EBITDA."""
    out, prev = pnl, F.col("GrossRevenue")
    for name, cost in WATERFALL_STEPS:
        out = out.withColumn(name, prev - F.col(cost))
        prev = F.col(name)
    return out


def ratio_of_gross(numerator: str) -> Column:
    gross = F.col("GrossRevenue")
    return F.when(gross != 0, F.try_divide(F.col(numerator), gross))


def pnl_ratios(pnl: DataFrame) -> DataFrame:
    """EBITDA, discount, COGS and labour as fractions of gross revenue (null when gross is 0)."""
    return pnl.withColumns({name: ratio_of_gross(num) for name, num in RATIO_COLUMNS})


def clean_pnl(pnl_monthly: DataFrame) -> DataFrame:
    """One row per month, duplicate months summed, with the cost waterfall and ratios.

    Summing duplicate months doubles their revenue and rent; that is the
    retailer's own rule for this table (see also the first-row and
    labour-only collapses in :mod:`profitscope.operators.finance`).
    """
    summed = collapse_sum(pnl_monthly, ["Month"], PNL_MONEY_COLUMNS)
    return pnl_ratios(ebitda_waterfall(summed))


_PNL_SUMS = ", ".join(f"{q.exact_sum(c)} AS {c}" for c in PNL_MONEY_COLUMNS)
CLEAN_PNL_CTE = f"""
pnl_summed AS (SELECT Month, {_PNL_SUMS} FROM pnl_monthly GROUP BY Month),
clean_pnl AS (
  SELECT *,
    GrossRevenue - TotalCOGS AS AfterCOGS,
    GrossRevenue - TotalCOGS - TotalDiscounts AS AfterDiscounts,
    GrossRevenue - TotalCOGS - TotalDiscounts - TotalShipping AS AfterShipping,
    GrossRevenue - TotalCOGS - TotalDiscounts - TotalShipping - TotalPaymentFees AS AfterPaymentFees,
    GrossRevenue - TotalCOGS - TotalDiscounts - TotalShipping - TotalPaymentFees - MonthlyLaborCost AS AfterLabor,
    GrossRevenue - TotalCOGS - TotalDiscounts - TotalShipping - TotalPaymentFees - MonthlyLaborCost - WarehouseRent AS EBITDA,
    CASE WHEN GrossRevenue <> 0 THEN (GrossRevenue - TotalCOGS - TotalDiscounts - TotalShipping - TotalPaymentFees - MonthlyLaborCost - WarehouseRent) / GrossRevenue END AS EBITDAMarginPct,
    CASE WHEN GrossRevenue <> 0 THEN TotalDiscounts / GrossRevenue END AS DiscountRatePct,
    CASE WHEN GrossRevenue <> 0 THEN TotalCOGS / GrossRevenue END AS COGSRatePct,
    CASE WHEN GrossRevenue <> 0 THEN MonthlyLaborCost / GrossRevenue END AS LaborRatePct
  FROM pnl_summed)"""

CLEAN_PNL_SQL = f"WITH {CLEAN_PNL_CTE} SELECT * FROM clean_pnl"

# --------------------------------------------------------------------------- ops log

OPS_FIELDS = [
    ("Month", "text"), ("Supervisor", "text"), ("LaborCost", "decimal"),
    ("WarehouseRent", "decimal"), ("OrdersProcessed", "whole"), ("Incidents", "whole"),
    ("ErrorRate", "decimal"), ("AvgPickTimeMin", "decimal"), ("AvgPackTimeMin", "decimal"),
]
OPS_SEPARATOR = "~"


def parse_ops_lines(ops_log_lines: DataFrame) -> DataFrame:
    """Split each raw line into the nine named fields and flag malformed lines.

    A line is valid when it has exactly nine ``~``-separated fields and fields
    three to nine parse as numbers. ``Month`` and ``Supervisor`` are stripped.
    """
    parts = F.split(F.col("line"), OPS_SEPARATOR, -1)
    fields = {}
    checks = [F.size(parts) == len(OPS_FIELDS)]
    for i, (name, kind) in enumerate(OPS_FIELDS):
        raw = F.get(parts, i)
        if kind == "text":
            fields[name] = strip_ws(raw)
        else:
            checks.append(parse_decimal(raw).isNotNull())
            fields[name] = parse_whole(raw) if kind == "whole" else parse_decimal(raw)
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return ops_log_lines.select(
        "source_file", "line_no", "line",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *[c.alias(n) for n, c in fields.items()],
    )


def ops_monthly(valid_lines: DataFrame) -> DataFrame:
    """Per month: summed labour, orders and incidents, maximum rent, unweighted means."""
    return valid_lines.groupBy("Month").agg(
        exact_sum("LaborCost").alias("TotalLaborCost"),
        F.max("WarehouseRent").alias("WarehouseRent"),
        F.sum("OrdersProcessed").alias("TotalOrdersProcessed"),
        F.sum("Incidents").alias("TotalIncidents"),
        F.try_divide(exact_sum("ErrorRate"), F.count("ErrorRate").cast("double")).alias("AvgErrorRate"),
        F.try_divide(exact_sum("AvgPickTimeMin"), F.count("AvgPickTimeMin").cast("double")).alias("AvgPickTimeMin"),
        F.try_divide(exact_sum("AvgPackTimeMin"), F.count("AvgPackTimeMin").cast("double")).alias("AvgPackTimeMin"),
    )


def clean_ops_log(ops_log_lines: DataFrame) -> DataFrame:
    """Monthly operations summary from the valid lines of the raw log."""
    return ops_monthly(parse_ops_lines(ops_log_lines).filter("valid"))


def malformed_ops_lines(ops_log_lines: DataFrame) -> DataFrame:
    """Lines set aside by the parser, with their file and line number."""
    return parse_ops_lines(ops_log_lines).filter(~F.col("valid")).select("source_file", "line_no", "line")


def _ops_field(i: int) -> str:
    return f"string_split(line, '{OPS_SEPARATOR}')[{i + 1}]"


_OPS_CHECKS = " AND ".join(f"({q.parse_decimal(_ops_field(i))}) IS NOT NULL" for i in range(2, 9))
_OPS_SELECT = ",\n         ".join(
    (
        f"{q.strip(_ops_field(i))} AS {n}" if k == "text"
        else f"{q.parse_whole(_ops_field(i)) if k == 'whole' else q.parse_decimal(_ops_field(i))} AS {n}"
    )
    for i, (n, k) in enumerate(OPS_FIELDS)
)
OPS_LINES_CTE = f"""
ops_lines AS (
  SELECT source_file, line_no, line,
         COALESCE(len(string_split(line, '{OPS_SEPARATOR}')) = 9 AND {_OPS_CHECKS}, FALSE) AS valid,
         {_OPS_SELECT}
  FROM ops_log_lines),
ops_valid AS (SELECT * FROM ops_lines WHERE valid)"""

CLEAN_OPS_LOG_CTE = f"""{OPS_LINES_CTE},
clean_ops_log AS (
  SELECT Month, {q.exact_sum('LaborCost')} AS TotalLaborCost, MAX(WarehouseRent) AS WarehouseRent,
         CAST(SUM(OrdersProcessed) AS BIGINT) AS TotalOrdersProcessed,
         CAST(SUM(Incidents) AS BIGINT) AS TotalIncidents,
         {q.exact_avg('ErrorRate')} AS AvgErrorRate,
         {q.exact_avg('AvgPickTimeMin')} AS AvgPickTimeMin,
         {q.exact_avg('AvgPackTimeMin')} AS AvgPackTimeMin
  FROM ops_valid GROUP BY Month)"""

CLEAN_OPS_LOG_SQL = f"WITH {CLEAN_OPS_LOG_CTE} SELECT * FROM clean_ops_log"

# --------------------------------------------------------------------------- marketing


def marketing_rows(marketing_spend: DataFrame) -> DataFrame:
    """Spend rows with ``Month`` cut to ``yyyy-MM`` and ``Channel`` stripped; keyless rows dropped.

    Exact duplicate rows are kept: repeated rows all add to the totals.
    """
    month = F.substring(strip_ws("Month"), 1, 7)
    channel = strip_ws("Channel")
    return (
        marketing_spend.select(month.alias("Month"), channel.alias("Channel"), F.col("AdSpend").alias("Spend"))
        .filter(F.col("Month").isNotNull() & (F.col("Month") != "")
                & F.col("Channel").isNotNull() & (F.col("Channel") != ""))
    )


def clean_marketing(marketing_spend: DataFrame) -> DataFrame:
    """Spend per month and channel; an all-null group totals 0, credits reduce it."""
    return marketing_rows(marketing_spend).groupBy("Month", "Channel").agg(zero_sum("Spend").alias("Spend"))


CLEAN_MARKETING_CTE = f"""
marketing_rows AS (
  SELECT substr({q.strip('Month')}, 1, 7) AS Month, {q.strip('Channel')} AS Channel, AdSpend AS Spend
  FROM marketing_spend),
clean_marketing AS (
  SELECT Month, Channel, {q.zero_sum('Spend')} AS Spend FROM marketing_rows
  WHERE Month IS NOT NULL AND Month <> '' AND Channel IS NOT NULL AND Channel <> ''
  GROUP BY Month, Channel)"""

CLEAN_MARKETING_SQL = f"WITH {CLEAN_MARKETING_CTE} SELECT * FROM clean_marketing"

# --------------------------------------------------------------------------- rate card


def clean_rate_card(storage_rates: DataFrame) -> DataFrame:
    """Rate card with categories stripped and title-cased; rows and duplicates kept."""
    return storage_rates.select(
        title_case(strip_ws("Category")).alias("Category"),
        "Handling_Type",
        "Monthly_Storage_Fee_Per_Unit",
    )

CLEAN_RATE_CARD_CTE = f"""
clean_rate_card AS (
  SELECT {q.title_case(q.strip('Category'))} AS Category, Handling_Type, Monthly_Storage_Fee_Per_Unit
  FROM storage_rates)"""

CLEAN_RATE_CARD_SQL = f"WITH {CLEAN_RATE_CARD_CTE} SELECT * FROM clean_rate_card"
