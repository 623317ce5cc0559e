"""Forecast of how often each product will be ordered in the coming weeks."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import calendar_days
from orderlake.session import checkpointed

#: The weekly demand over each of these last numbers of weeks describes a product.
SPANS = (1, 4, 13, 52)
#: Most earlier periods that the model learns from.
PERIODS = 4


@dataclass
class DemandForecast:
    model: PipelineModel | None
    holdout_error: float | None  # mean squared error a week on the latest period, learned without it
    repeated_error: float | None  # the same for repeating each product's last week
    forecast: DataFrame


def _weekly(first: int, weeks: int) -> Column:
    """Lines a week over the weeks first, first + 1, ... before the forecast (0 is the last one)."""
    inside = (F.col("week") >= first) & (F.col("week") < first + weeks)
    return F.coalesce(F.sum(F.when(inside, F.col("lines"))), F.lit(0)) / weeks


def demand_forecast(stg_orders: DataFrame, stg_products: DataFrame, as_of: dt.date, weeks: int = 8) -> DemandForecast:
    """Expected order lines of every product in each of the `weeks` weeks from as_of.

    A linear model learns how the demand of a period follows from the
    demand before it, on up to four earlier periods of the same length.
    Each of them needs as long a history before it; without one, the
    demand of the last weeks goes on.  Lines from as_of on or without a
    purchase time have no influence.  Lines are counted by product and week
    before anything else, so a product with very many lines is no hot key.
    """
    ago = calendar_days("order_purchase_timestamp", F.lit(as_of))
    counts = (stg_orders.where(F.col("order_purchase_timestamp") < F.lit(as_of))
              .groupBy("product_id", F.floor((ago - 1) / 7).alias("week")).agg(F.count("*").alias("lines")))
    counts = checkpointed(counts)
    known = (counts.agg(F.max("week")).first()[0] or 0) + 1
    starts = [n * weeks for n in range(1, PERIODS + 1) if (n + 1) * weeks <= known]
    spans = {s: [min(w, known - s) for w in SPANS] for s in (0, *starts)}
    features = [f"last_{w}" for w in SPANS]
    columns = [_weekly(s, w).alias(f"{name}_{s}") for s in spans for name, w in zip(features, spans[s])]
    columns += [_weekly(s - weeks, weeks).alias(f"demand_{s}") for s in starts]
    history = counts.groupBy("product_id").agg(_weekly(0, weeks).alias("recent"), *columns)
    table = checkpointed(stg_products.select("product_id").join(history, "product_id", "left").na.fill(0.0))

    def at(start: int, *more: Column | str) -> DataFrame:
        return table.select("product_id", *more, *[F.col(f"{f}_{start}").alias(f) for f in features])

    def fit(chosen: list[int]) -> PipelineModel:
        rows = [at(s, F.col(f"demand_{s}").alias("demand")) for s in chosen]
        training = rows[0]
        for more in rows[1:]:
            training = training.unionAll(more)
        return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                                LinearRegression(labelCol="demand", regParam=0.001)]).fit(training)

    model = error = repeated = None
    expected, rows = F.col("recent"), at(0, "recent")
    if starts and not table.isEmpty():
        if len(starts) > 1:
            tested = fit(starts[1:]).transform(at(weeks, F.col(f"demand_{weeks}").alias("demand")))
            missed = F.greatest("prediction", F.lit(0.0)) - F.col("demand")
            error, repeated = tested.agg(F.avg(missed * missed), F.avg((F.col("last_1") - F.col("demand")) ** 2)).first()
        model = fit(starts)
        rows, expected = model.transform(rows), F.greatest("prediction", F.lit(0.0))
    dates = F.array(*[F.lit(as_of + dt.timedelta(7 * n)) for n in range(weeks)])
    forecast = rows.select("product_id", F.explode(dates).alias("week_start"),
                           F.round(F.col("recent") * weeks).cast("long").alias("recent_lines"),
                           expected.alias("predicted_lines"))
    return DemandForecast(model, error, repeated, forecast)
