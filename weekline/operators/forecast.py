"""Forecasting counts a few steps ahead, for all series at once.

Counts of an outbreak grow or fall by a factor per step; between outbreaks they move about a
level. Which of the two a series does is read from its last values: a straight line is fitted
to their logarithms, and its slope is used only if it stands out from their scatter.
Everything is an aggregate over the last few values of each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values that the line is fitted to, and those that the level is the mean of.
FITTED, LEVEL = 6, 4
#: Standard errors by which a slope must differ from none.
CLEAR = 4.0
#: Share of its growth that a series keeps from one step to the next.
KEPT = 0.9


def forecast_counts(series: DataFrame, keys: list[str], order: str, value: str, steps: int) -> DataFrame:
    """The next ``steps`` values of each series: keys, step (from 1) and forecast.

    Series without a value that is not null give no rows; short ones are forecast at their
    level. Forecasts are never negative. A series must fit into one task.
    """
    latest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    known = series.where(F.col(value).isNotNull()).select(*keys, order, F.greatest(F.col(value), F.lit(0)).alias("v"))
    last = known.withColumn("back", F.row_number().over(latest)).where(F.col("back") <= FITTED)
    x, y = -F.col("back"), F.log1p("v")
    fits = last.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(F.when(F.col("back") <= LEVEL, F.col("v"))).alias("level"),
        F.avg("v").alias("mean"),
        F.avg(y).alias("y"),
        F.var_pop(y).alias("var_y"),
        F.var_pop(x).alias("var_x"),
        F.covar_pop(x, y).alias("cov"),
    )
    slope = F.col("cov") / F.col("var_x")
    scatter = F.col("n") * (F.col("var_y") - slope * F.col("cov")) / (F.col("n") - 2)
    # Counts scatter by themselves, however evenly the last ones happen to lie.
    error = F.sqrt(F.greatest(scatter, 1 / (F.col("mean") + 1)) / (F.col("n") * F.col("var_x")))
    step = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    fits = fits.select(*keys, "n", "level", "y", F.when(F.col("n") == FITTED, slope).alias("slope"), F.when(F.col("n") == FITTED, error).alias("error"), step)
    grown = F.lit((FITTED - 1) / 2) + KEPT * (1 - F.pow(F.lit(KEPT), F.col("step"))) / (1 - KEPT)
    trend = F.greatest(F.expm1(F.col("y") + F.col("slope") * grown), F.lit(0.0))
    return fits.select(*keys, "step", F.when(F.abs("slope") > CLEAR * F.col("error"), trend).otherwise(F.col("level")).alias("forecast"))
