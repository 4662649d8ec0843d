"""Sample documents so that sources, languages and topics reach target weights.

Token totals are kept per cell (one combination of source, language and topic).
Iterative proportional fitting scales the cells to each target in turn until
all hold at once; the result is the mix closest to the corpus that meets them.
A document's chance of staying is its cell's fitted weight over its weight in
the corpus, scaled so that the most wanted cell stays whole.

Topics are found in the texts themselves: documents with similar words, weighted
by how rare each word is, form a topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitscope.llm.tables import stored

#: Times all targets are fitted; the tests hold the result to within a thousandth of each target.
ROUNDS = 12
#: Rounds planned as one Spark job.
ROUNDS_A_JOB = 4

#: Topics that a corpus is divided into.
TOPICS = 8
#: Hashed words that documents are compared by.
WORD_BUCKETS = 1 << 12
#: Times the topics are moved to the middle of their documents.
TOPIC_ROUNDS = 10


def with_word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their number of words in the column mix_tokens and how often each hashed word occurs in mix_counts.

    Words stand between white space; null and empty texts have none.
    """
    words = docs.withColumn("mix_words", F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), ""))
    counted = words.withColumn("mix_tokens", F.size("mix_words").cast("long"))
    return HashingTF(inputCol="mix_words", outputCol="mix_counts", numFeatures=WORD_BUCKETS).transform(counted).drop("mix_words")


def fit_topics(counted: DataFrame, topics: int = TOPICS, seed: int = 0) -> PipelineModel | None:
    """Learn topics from the word counts of all texts with words; None if there are none."""
    counts = counted.where("mix_tokens > 0").select("mix_counts")
    if counts.isEmpty():
        return None
    rarity = IDF(inputCol="mix_counts", outputCol="mix_rarity").fit(counts)
    scaled = Normalizer(inputCol="mix_rarity", outputCol="mix_direction")
    groups = KMeans(featuresCol="mix_direction", predictionCol="mix_group", k=topics, maxIter=TOPIC_ROUNDS, seed=seed, solver="row")
    return PipelineModel([rarity, scaled, groups.fit(scaled.transform(rarity.transform(counts)))])


def with_topic(counted: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Documents with word counts, these replaced by the topic in the column mix_topic; texts without words have the topic ''."""
    if model is None:
        return counted.withColumn("mix_topic", F.lit("")).drop("mix_counts")
    topic = F.when(F.col("mix_tokens") > 0, F.concat(F.lit("topic "), F.col("mix_group"))).otherwise("")
    return model.transform(counted).withColumn("mix_topic", topic).drop("mix_counts", "mix_rarity", "mix_direction", "mix_group")


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]]) -> DataFrame:
    """Fit the column tokens of a table of cells to a target for each named column.

    A target is a mapping from value to share, or a power: shares are then
    proportional to the value's own tokens to that power, which lifts small
    values (1 leaves them, 0 makes all equal). Shares are scaled to add up to
    one; values that a mapping lacks get none. Adds the column weight, the
    cell's share of the fitted mix.
    """
    for name, target in targets.items():
        if isinstance(target, Mapping):
            shares = cells.sparkSession.createDataFrame([(str(k), float(v)) for k, v in target.items()], f"{name} string, wanted_{name} double")
            shares = shares.join(cells.select(name).distinct(), name)
        else:
            shares = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(float(target))).alias(f"wanted_{name}"))
        total = shares.agg(F.sum(f"wanted_{name}").alias("all_wanted"))
        shares = shares.crossJoin(F.broadcast(total)).select(name, (F.col(f"wanted_{name}") / F.col("all_wanted")).alias(f"wanted_{name}"))
        cells = cells.join(shares, name, "left").na.fill(0.0, [f"wanted_{name}"])
    fitted = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "raked")
    for i in range(ROUNDS):
        for name in targets:
            held = F.sum("weight").over(Window.partitionBy(name))
            fitted = fitted.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"wanted_{name}") / held).otherwise(0.0))
        if (i + 1) % ROUNDS_A_JOB == 0:
            fitted = stored(fitted, "raked")
    return fitted.drop(*[f"wanted_{name}" for name in targets])


def sampling_rates(documents: DataFrame, targets: Mapping[str, float | Mapping[str, float]]) -> DataFrame:
    """Chance of staying for each cell of a table with tokens and the targets' columns."""
    cells = stored(documents.where("tokens > 0").groupBy(*targets).agg(F.sum("tokens").alias("tokens")), "cells")
    fitted = rake(cells, targets).withColumn("lift", F.col("weight") / F.col("tokens"))
    most = fitted.agg(F.max("lift").alias("most"))
    return fitted.crossJoin(F.broadcast(most)).select(*targets, "weight", F.when(F.col("most") > 0, F.col("lift") / F.col("most")).otherwise(0.0).alias("probability"))


def mix(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]], key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """The documents' columns with mix_tokens, mix_topic, mix_weight, mix_probability and mix_kept added.

    targets names columns of docs, or topic for the topic found in the text. mix_weight is
    the fitted share of the document's cell. The choice depends on the key and
    the seed only, so a repeated run keeps the same documents. A null source,
    language or topic counts as the value '' and is fitted like any other.
    Texts without words weigh nothing and always stay. Repeated keys stay or go
    together; rows without a key are drawn by their text. An empty table gives an
    empty result.
    """
    counted = stored(with_word_counts(docs, text), "word_counts")
    measured = with_topic(counted, fit_topics(counted, seed=seed))
    cell = {name: F.coalesce(F.col("mix_topic" if name == "topic" else name).cast("string"), F.lit("")) for name in targets}
    rates = sampling_rates(measured.select(F.col("mix_tokens").alias("tokens"), *[c.alias(name) for name, c in cell.items()]), targets)
    rates = rates.select(*[F.col(name).alias(f"mix_cell_{name}") for name in targets], F.col("weight").alias("mix_weight"), F.col("probability").alias("mix_probability"))
    drawn = F.shiftrightunsigned(F.when(F.col(key).isNotNull(), F.xxhash64(key, F.lit(f"mix {seed}"))).otherwise(F.xxhash64(text, F.lit(f"mix {seed}"))), 11) / F.lit(float(1 << 53))
    joined = measured.withColumns({f"mix_cell_{name}": c for name, c in cell.items()}).join(stored(rates, "rates"), [f"mix_cell_{name}" for name in targets], "left")
    return (
        joined.withColumn("mix_probability", F.when(F.col("mix_tokens") == 0, 1.0).otherwise(F.col("mix_probability")))
        .withColumn("mix_kept", drawn < F.col("mix_probability"))
        .drop(*[f"mix_cell_{name}" for name in targets])
    )
