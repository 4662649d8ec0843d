"""Return propensity: a logistic regression over order-line, product and
customer features of the enriched master, trained on earlier months and used
to score later ones. Training and scoring run as Spark ML stages, so the data
never leaves the executors.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions import strip_ws

CATEGORICAL = ["CategoryKey", "Region", "ShippingProvider", "AcqChannel", "LoyaltyTier", "Device"]
NUMERIC = [
    "Quantity", "SellingPrice", "CostPrice", "ShippingCost", "PaymentProcessingFee", "ProjectedLTV",
    "CustomerReturnRatePct", "GrossMarginPct", "ReturnRate", "AverageDaysInInventory", "StorageCostPerUnit",
    "RewardPoints", "EcoFlag", "DeadStockFlag",
]
SPLIT_MONTH = "2024-01"
#: Lines that one task holds while the regression is fitted, about 100 MB of features.
LINES_A_TASK = 1 << 18


def return_features(master: DataFrame) -> DataFrame:
    """Model inputs from enriched master lines (never the label, log or extraction time)."""
    return master.select(
        "OrderID", "ProductID", "Month", "ReturnFlag",
        F.lower(strip_ws("Category")).alias("CategoryKey"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL[1:]],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC[:-2]],
        F.col("EcoFriendly").cast("double").alias("EcoFlag"),
        F.col("IsDeadStock").cast("double").alias("DeadStockFlag"),
    ).fillna("unknown", subset=["CategoryKey"])


def _feature_stages() -> list:
    indexed, encoded, imputed = ([f"{c}_{kind}" for c in columns] for columns, kind in ((CATEGORICAL, "idx"), (CATEGORICAL, "vec"), (NUMERIC, "imp")))
    return [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features", handleInvalid="keep"),
    ]


def noise_penalty(lines: int, returned: int, features: int) -> float:
    """The L1 penalty that a feature without any signal is not expected to overcome.

    The gradient of such a feature (scaled to unit variance) varies by
    sqrt(r (1 - r) / lines) for a return rate r, and the largest of so many by
    sqrt(2 ln features) times that.
    """
    rate = returned / lines
    return math.sqrt(2 * math.log(features) * rate * (1 - rate) / lines)


def spread(rows: DataFrame, lines: int) -> DataFrame:
    """Order lines in parts of about ``LINES_A_TASK``; left as they are if there are enough parts already.

    Features take much less room in files than in memory, so one part of a file can be too much for a task.
    """
    parts = math.ceil(lines / LINES_A_TASK)
    return rows.repartition(parts, "OrderID") if rows.rdd.getNumPartitions() < parts else rows


def fit_return_model(features: DataFrame, split_month: str = SPLIT_MONTH) -> PipelineModel:
    """Fit on labelled lines of months before ``split_month``.

    All product, customer and order features take part. The penalty leaves out
    those that carry no more than noise, and shrinks as the history grows, so weaker
    signals come in once there are enough lines to tell them from chance.
    """
    train = features.filter((F.col("Month") < split_month) & F.col("ReturnFlag").isNotNull()).withColumn(
        "label", F.col("ReturnFlag").cast("double"))
    prepared = Pipeline(stages=_feature_stages()).fit(train)
    vectors = prepared.transform(train)
    lines, returned, width = vectors.agg(F.count("*"), F.sum("ReturnFlag"), F.max(F.size(vector_to_array("features")))).first()
    regression = LogisticRegression(maxIter=100, elasticNetParam=1.0, regParam=noise_penalty(lines, returned, width))
    return PipelineModel(stages=[*prepared.stages, regression.fit(prepared.transform(spread(train, lines)))])


def score_returns(model: PipelineModel, features: DataFrame, split_month: str = SPLIT_MONTH) -> DataFrame:
    """Return probability of every labelled line of ``split_month`` or later."""
    scored = model.transform(features.filter((F.col("Month") >= split_month) & F.col("ReturnFlag").isNotNull()))
    return scored.select(
        "OrderID", "ProductID", "Month", "ReturnFlag",
        vector_to_array("probability")[1].alias("ReturnProbability"),
    )
