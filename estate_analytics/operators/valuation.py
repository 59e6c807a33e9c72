"""Sale price model based on a time trend and property attributes.

The log price per square metre is modelled as a yearly trend plus one effect per district, type and
material. Past sales are first aggregated to a trimmed mean per cell, a combination of those factors
and year. This is the only pass over the sales, and it keeps mistyped prices from biasing the fit.
The terms are then estimated by backfitting, each against the residuals of the others. The effects
stay in DataFrames throughout.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.money import unit_price
from estate_analytics.operators.joins import skew_join, broadcast_if_few_rows
from estate_analytics.operators.summaries import summed
from estate_analytics.sources.scratch import ScratchDir

FACTORS = ("district_id", "type_id", "material_id")
BACKFIT_ITERATIONS = 3
# Regularization strength: shrinks effects towards zero about as much as this many average sales.
SHRINKAGE_SALES = 1.0
# Unit prices are binned on a log2 scale. Those over two bins from the median are treated as typos.
BIN_WIDTH = math.log(2)
MEDIAN_BIN_RADIUS = 2
DAYS_PER_YEAR = 365.25
TREND_ORIGIN = date(2020, 1, 1)
# Prevents the exponential from overflowing or underflowing, however far the trend is extrapolated.
LOG_PRICE_LIMIT = 700.0


def _years_since_origin() -> Column:
    return F.datediff("date", F.lit(TREND_ORIGIN)) / DAYS_PER_YEAR


@dataclass(frozen=True)
class PriceModel:
    """Coefficients of the log unit price. Each factor has a table of all ids seen in training."""

    intercept: float
    yearly_trend: float
    effects: Mapping[str, DataFrame]

    def with_estimate(self, sales: DataFrame) -> DataFrame:
        """Add the predicted price as ``estimate``. Requires ``date``, ``square`` and the factors."""
        log_unit_price = (
            self.intercept + self.yearly_trend * _years_since_origin() + F.col("effect")
        )
        limit = F.lit(LOG_PRICE_LIMIT)
        estimate = F.exp(
            F.least(F.greatest(F.log("square") + log_unit_price, -limit), limit)
        )
        return (
            _with_effect(sales, self.effects)
            .withColumn("estimate", estimate)
            .drop("effect")
        )


def fit_price_model(sales: DataFrame) -> PriceModel | None:
    """Fit the model on sales with a positive ``cost`` and ``square``; return None if there are none."""
    with ScratchDir(sales.sparkSession) as scratch:
        cells = scratch.keep(_trimmed_mean_prices(sales))
        if cells.isEmpty():
            return None
        model = _fit_trend(cells, {})
        for _ in range(BACKFIT_ITERATIONS):
            for factor in FACTORS:
                model = _fit_effects(cells, model, factor)
            model = _fit_trend(cells, model.effects)
    return model


def _with_effect(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Add the sum of the factor effects as ``effect``. Null or unseen ids contribute zero."""
    joined = df
    for factor, table in effects.items():
        joined = skew_join(joined, table, [factor], sample_from=df)
    effect_columns = [f"{factor}_effect" for factor in effects]
    return joined.withColumn(
        "effect", sum(map(F.zeroifnull, effect_columns), F.lit(0.0))
    ).drop(*effect_columns)


def _fit_trend(cells: DataFrame, effects: Mapping[str, DataFrame]) -> PriceModel:
    """Fit the intercept and trend to the residuals of the effects by weighted least squares."""
    years = F.col("years")
    residual = F.col("label") - F.col("effect")
    terms = (F.lit(1), years, residual, years * years, years * residual)
    sums = _with_effect(cells, effects).agg(
        *[F.sum(F.col("weight") * term) for term in terms]
    )
    weight, x, y, xx, xy = sums.first()
    trend = (xy - x * y / weight) / (xx - x * x / weight + SHRINKAGE_SALES)
    return PriceModel((y - trend * x) / weight, trend, effects)


def _fit_effects(cells: DataFrame, model: PriceModel, factor: str) -> PriceModel:
    """Refit a factor's effects as the regularized mean residual of the other terms, per id."""
    other_effects = {
        name: table for name, table in model.effects.items() if name != factor
    }
    residual = (
        F.col("label")
        - model.intercept
        - model.yearly_trend * F.col("years")
        - F.col("effect")
    )
    regularized_mean = F.sum(F.col("weight") * residual) / (
        F.sum("weight") + SHRINKAGE_SALES
    )
    by_id = _with_effect(cells.dropna(subset=factor), other_effects).groupBy(factor)
    factor_effects = broadcast_if_few_rows(
        by_id.agg(regularized_mean.alias(f"{factor}_effect"))
    )
    return replace(model, effects={**other_effects, factor: factor_effects})


def _trimmed_mean_prices(sales: DataFrame) -> DataFrame:
    """Compute the mean log unit price per cell, excluding outliers far from the cell's median."""
    cell_key = [*FACTORS, "year"]
    log_unit_price = F.col("log_unit_price")
    bins = (
        sales.withColumns(
            {"year": F.year("date"), "log_unit_price": F.log(unit_price())}
        )
        .where(log_unit_price < math.inf)
        .groupBy(*cell_key, F.floor(log_unit_price / BIN_WIDTH).alias("bin"))
        .agg(
            F.count("*").alias("weight"),
            F.sum(_years_since_origin()).alias("years"),
            F.sum(log_unit_price).alias("label"),
        )
    )
    cell_window = Window.partitionBy(*cell_key)
    cumulative_weight = F.sum("weight").over(cell_window.orderBy("bin"))
    reaches_median = 2 * cumulative_weight >= F.sum("weight").over(cell_window)
    median_bin = F.min(F.when(F.col("past_half"), F.col("bin"))).over(cell_window)
    centred = bins.withColumn("past_half", reaches_median).withColumn(
        "off", F.col("bin") - median_bin
    )
    means = [(F.sum(name) / F.sum("weight")).alias(name) for name in ("years", "label")]
    return (
        centred.where(F.abs("off") <= MEDIAN_BIN_RADIUS)
        .groupBy(*cell_key)
        .agg(summed("weight"), *means)
    )
