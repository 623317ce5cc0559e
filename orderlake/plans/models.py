"""Models trained on the order history with Spark ML.

Feature tables are DataFrame aggregations (one row per customer or line);
training and scoring are distributed Spark ML pipelines.  Training tables
are stored, and persisted (memory, spilling to disk) for the duration of a fit,
since every pipeline stage and optimizer iteration passes over them again.  Each
training function returns the fitted model together with a held-out
metric, so a caller can refuse a model that does not beat chance.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import calendar_days, dollars_from_cent_sum
from orderlake.operators.ranking import with_position
from orderlake.plans.intermediate import line_total_cents
from orderlake.session import checkpointed


def holdout_split(df: DataFrame, keys: list[str], share: float = 0.2, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a hash of the keys: the same rows land in the same side on every
    run, whatever the partitioning or row order (randomSplit depends on both)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1000))
    held = bucket < F.lit(int(share * 1000))
    return df.where(~held), df.where(held)


#: Partitions of a training table for each core.
PARTS_PER_CORE = 3


def persisted_for_fit(table: DataFrame) -> DataFrame:
    """A stored table, persisted in a few partitions for each core of the cluster.

    A fit runs hundreds of stages over its rows, and every task reports to the
    driver.  So the number of tasks follows the cluster and not the table.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.coalesce(PARTS_PER_CORE * cores).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class TrainedModel:
    model: PipelineModel
    holdout_auc: float | None
    scores: DataFrame


# ---- customer segments --------------------------------------------------------

def rfm_features(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (dollars) per customer."""
    valid = lines.where(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    return valid.groupBy("customer_id").agg(
        calendar_days(F.max("order_purchase_timestamp"), F.lit(as_of)).cast("double").alias("recency_days"),
        F.countDistinct("order_id").cast("double").alias("frequency"),
        (F.coalesce(F.sum("price_cents"), F.lit(0)) / 100.0).alias("monetary"))


def customer_segments_kmeans(lines: DataFrame, as_of: dt.date, k: int = 4, seed: int = 7) -> TrainedModel:
    """k-means over standardised log-RFM features; segment 0..k-1 per customer.

    Each iteration is a distributed pass over the feature table (one row
    per customer), never over the lines.
    """
    feats = rfm_features(lines, as_of).withColumns({
        "log_recency": F.log1p(F.greatest(F.col("recency_days"), F.lit(0.0))),
        "log_frequency": F.log1p("frequency"),
        "log_monetary": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
    })
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["log_recency", "log_frequency", "log_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
    ])
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    model = pipeline.fit(feats)
    scores = model.transform(feats).select("customer_id", F.col("segment").cast("int").alias("segment"),
                                           "recency_days", "frequency", "monetary")
    return TrainedModel(model, None, scores)


# ---- churn propensity ------------------------------------------------------------

def customer_features(lines: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Order-history features of each customer, as they were known at `cutoff`.

    Only deliveries before the cutoff count; order statuses carry no date, so they are left out.
    """
    before = lines.where(F.col("customer_id").isNotNull()
                         & (F.col("order_purchase_timestamp") < F.lit(cutoff)))
    hist = before.groupBy("customer_id").agg(
        calendar_days(F.max("order_purchase_timestamp"), F.lit(cutoff)).cast("double").alias("recency_days"),
        calendar_days(F.min("order_purchase_timestamp"), F.lit(cutoff)).cast("double").alias("tenure_days"),
        F.countDistinct("order_id").cast("double").alias("orders"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        (F.coalesce(F.sum("price_cents"), F.lit(0)) / 100.0).alias("spend"),
        F.coalesce(F.avg(F.when(F.col("order_delivered_customer_date") < F.lit(cutoff),
                                F.col("delivered_on_time").cast("double"))), F.lit(0.0)).alias("on_time_share"),
        F.countDistinct(F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")).cast("double")
        .alias("active_months"))
    state = customers.select("customer_id", F.coalesce("customer_state", F.lit("?")).alias("customer_state"))
    return hist.join(state, "customer_id", "left").fillna({"customer_state": "?"})


CHURN_NUMERIC = ("recency_days", "tenure_days", "orders", "lines", "spend", "on_time_share", "active_months")


def churn_propensity_model(lines: DataFrame, customers: DataFrame, as_of: dt.date, horizon_days: int = 90,
                           seed: int = 11) -> TrainedModel:
    """Probability that a customer places no order in the next `horizon_days`.

    Training rows: history before as_of - horizon, labelled by whether the
    customer ordered in the following horizon.  The model (logistic
    regression on scaled features) is evaluated on a 20% hold-out, then
    scores every customer from their full history up to as_of.
    """
    train_cutoff = as_of - dt.timedelta(days=horizon_days)
    feats = customer_features(lines, customers, train_cutoff)
    future = (lines.where((F.col("order_purchase_timestamp") >= F.lit(train_cutoff))
                          & (F.col("order_purchase_timestamp") < F.lit(as_of)))
              .select("customer_id").distinct().withColumn("returned", F.lit(1.0)))
    labelled = feats.join(future, "customer_id", "left").withColumn(
        "label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0)).drop("returned")
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(CHURN_NUMERIC), outputCols=[f"{c}_i" for c in CHURN_NUMERIC]),
        StringIndexer(inputCol="customer_state", outputCol="state_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_idx"], outputCols=["state_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_i" for c in CHURN_NUMERIC] + ["state_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    labelled = persisted_for_fit(checkpointed(labelled))
    train, test = holdout_split(labelled, ["customer_id"], 0.2, seed)
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test)) \
        if not test.isEmpty() else None
    labelled.unpersist()
    current = customer_features(lines, customers, as_of)
    scores = model.transform(current).select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"))
    return TrainedModel(model, auc, scores)


# ---- customer lifetime value -----------------------------------------------------

@dataclass
class SpendForecast:
    """Predicted spend per customer, and the mean absolute error on customers held out from training."""

    model: PipelineModel | None
    holdout_error: float | None
    scores: DataFrame


SPEND_FEATURES = ("recent_spend", "earlier_spend", "recent_lines", "freshness")


def _spend_history(prefix: str, cutoff: Column, months: int) -> list[Column]:
    """Aggregates of a customer's lines before the cutoff; the last `months` before it count as recent."""
    bought = F.col("order_purchase_timestamp")
    begin = F.add_months(cutoff, -months)
    recent = (bought < cutoff) & (bought >= begin)
    idle = calendar_days(F.max(F.when(bought < cutoff, bought)), cutoff)
    return [
        dollars_from_cent_sum(F.when(recent, line_total_cents())).alias(f"{prefix}recent_spend"),
        dollars_from_cent_sum(F.when(bought < begin, line_total_cents())).alias(f"{prefix}earlier_spend"),
        F.count_if(recent).cast("double").alias(f"{prefix}recent_lines"),
        (30.0 / (30.0 + idle)).alias(f"{prefix}freshness"),
    ]


def customer_lifetime_value(lines: DataFrame, customers: DataFrame, as_of: dt.date, seed: int = 13) -> SpendForecast:
    """Spend of every customer in the 12 months from as_of, with their position by it.

    A linear model learns how the spend of one period follows from the history
    before it.  The period is the last 12 months, or the later half of a history
    of less than two years, whose spend is then scaled to 12 months.  Customers
    without orders count as spending nothing; a prediction below zero becomes
    zero.  `lines` is read twice, so pass a stored table.
    """
    known = lines.where(F.col("order_purchase_timestamp") < F.lit(as_of))
    span = known.agg(F.months_between(F.lit(as_of), F.min("order_purchase_timestamp"))).first()[0]
    months = 12 if span is None else max(1, min(12, round(span / 2)))
    last_year = F.col("order_purchase_timestamp") >= F.add_months(F.lit(as_of), -12)
    history = known.groupBy("customer_id").agg(
        dollars_from_cent_sum(F.when(last_year, line_total_cents())).alias("last_12m"),
        *_spend_history("then_", F.add_months(F.lit(as_of), -months), months), *_spend_history("now_", F.lit(as_of), months))
    table = checkpointed(customers.select("customer_id").join(history, "customer_id", "left").na.fill(0.0))
    at = lambda prefix: table.select(
        "customer_id", "last_12m", F.col("now_recent_spend").alias("label"), *[F.col(prefix + c).alias(c) for c in SPEND_FEATURES])
    train, test = holdout_split(at("then_"), ["customer_id"], 0.2, seed)
    model = error = None
    scored, predicted = at("now_"), F.col("last_12m")
    if not train.isEmpty():
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(SPEND_FEATURES), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1),
        ]).fit(train)
        missed = F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label")
        error = model.transform(test).agg(F.avg(F.abs(missed))).first()[0]
        scored, predicted = model.transform(scored), F.col("prediction") * (12 / months)
    scores = scored.select("customer_id", F.col("last_12m").alias("spend_last_12m_dollars"),
                           F.greatest(predicted, F.lit(0.0)).alias("predicted_12m_dollars"))
    return SpendForecast(model, error, with_position(scores, [F.desc("predicted_12m_dollars"), F.asc("customer_id")]))


# ---- late delivery --------------------------------------------------------------------

LATE_NUMERIC = ("price_dollars", "freight_value_dollars", "product_weight_g", "promised_days",
                "purchase_hour", "purchase_dow")


def delivery_features(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Per line: amounts, weight, promised lead time, purchase time and location/category."""
    state = customers.select("customer_id", "customer_state")
    return (enriched.join(state, "customer_id", "left")
            .withColumns({
                "promised_days": calendar_days("order_purchase_timestamp", "order_estimated_delivery_date")
                .cast("double"),
                "purchase_hour": F.hour("order_purchase_timestamp").cast("double"),
                "purchase_dow": F.dayofweek("order_purchase_timestamp").cast("double"),
                "product_weight_g": F.col("product_weight_g").cast("double"),
                "customer_state": F.coalesce("customer_state", F.lit("?")),
                "product_category_name": F.coalesce("product_category_name", F.lit("?")),
            }))


def late_delivery_model(enriched: DataFrame, customers: DataFrame, seed: int = 13,
                        max_bins: int = 512) -> TrainedModel:
    """Probability that a line is delivered after its estimated date.

    Trained (gradient-boosted trees) on delivered lines with a 20%
    hold-out; scores every line that has an estimate but no delivery yet,
    plus the delivered ones for comparison.  Categories and states are
    hashed to `max_bins` / 2 values, so any number of them can be used.
    """
    hashed = lambda c: F.pmod(F.xxhash64(c), F.lit(max_bins // 2)).cast("string")
    feats = delivery_features(enriched, customers)
    delivered = F.col("order_delivered_customer_date").isNotNull()
    feats = checkpointed(feats.where(F.col("order_estimated_delivery_date").isNotNull()).select(
        "order_id", "order_item_id", *LATE_NUMERIC,
        *(hashed(c).alias(f"{c}_hash") for c in ("customer_state", "product_category_name")),
        delivered.alias("delivered"), (~F.col("delivered_on_time")).cast("double").alias("label")))
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(LATE_NUMERIC), outputCols=[f"{c}_i" for c in LATE_NUMERIC]),
        StringIndexer(inputCols=["customer_state_hash", "product_category_name_hash"],
                      outputCols=["state_idx", "category_idx"], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_i" for c in LATE_NUMERIC] + ["state_idx", "category_idx"],
                        outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, maxBins=max_bins,
                      seed=seed),
    ])
    known = persisted_for_fit(feats.where("delivered").drop("delivered"))
    train, test = holdout_split(known, ["order_id", "order_item_id"], 0.2, seed)
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test)) \
        if not test.isEmpty() else None
    known.unpersist()
    scores = model.transform(feats).select(
        "order_id", "order_item_id", vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"))
    return TrainedModel(model, auc, scores)
