"""How likely a stock is to close higher on its next bar, learned from the indicators."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.bars import STOCK, by_stock_date
from marketspark.operators.indicators import UNCLASSIFIED, with_candle_class, with_moving_averages

AVERAGES = (5, 20, 60)
INPUTS = ("k_value", "d_value", "up_down", *(f"close_to_ma{n}" for n in AVERAGES))


def forecast_inputs(bars: DataFrame) -> DataFrame:
    """``INPUTS`` of every bar that has them all, with ``went_up`` and ``next_date`` of the stock's next bar.

    ``went_up`` is null without a next bar or its close.  Bars without a candle
    class are left out, but count as next bars.  ``bars`` has one row per stock and date.
    """
    w = by_stock_date()
    plain = bars.select(STOCK, "date", "open", "high", "low", "close", "k_value", "d_value")
    full = with_candle_class(with_moving_averages(plain, AVERAGES)).withColumns({
        "went_up": F.lead("close").over(w) > F.col("close"),
        "next_date": F.lead("date").over(w),
        **{f"close_to_ma{n}": F.try_divide("close", f"ma{n}") for n in AVERAGES},
    })
    return full.where(F.col("up_down") != UNCLASSIFIED).dropna(subset=list(INPUTS)).select(STOCK, "date", *INPUTS, "went_up", "next_date")


def trend_forecast(inputs: DataFrame, since: str) -> DataFrame:
    """``p_up`` of every bar from ``since`` on, beside what came true: ``stock_code, date, p_up, went_up``.

    The model is a logistic regression without penalty, fitted to all bars whose next
    bar is dated before ``since``.  ``p_up`` is null if those never rose or always did.
    ``inputs`` (:func:`forecast_inputs`) is read once for each fitting step, so store it first.
    """
    start = F.to_date(F.lit(since))
    known = inputs.where((F.col("next_date") < start) & F.col("went_up").isNotNull())
    tested = inputs.where(F.col("date") >= start)
    ups, downs = known.agg(F.count_if("went_up"), F.count_if(~F.col("went_up"))).first()
    if not ups or not downs:
        return tested.select(STOCK, "date", F.lit(None).cast("double").alias("p_up"), "went_up")
    vectors = VectorAssembler(inputCols=list(INPUTS), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", link="logit", labelCol="label", predictionCol="p_up", maxIter=100, tol=1e-10
    )
    model = regression.fit(vectors.transform(known.withColumn("label", F.col("went_up").cast("double"))).select("features", "label"))
    return model.transform(vectors.transform(tested)).select(STOCK, "date", "p_up", "went_up")


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per month and direction foretold: how many forecasts there were and what share came true."""
    checked = forecasts.where("p_up is not null and went_up is not null").withColumn("foretold_up", F.col("p_up") > 0.5)
    right = F.avg((F.col("foretold_up") == F.col("went_up")).cast("double"))
    month = F.trunc("date", "month").alias("month")
    return checked.groupBy(month, "foretold_up").agg(F.count(F.lit(1)).alias("forecasts"), right.alias("came_true"))
