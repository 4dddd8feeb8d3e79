"""Monthly revenue forecasts per product series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.functions.money import money_sum, amount_or_zero
from dealwake.operators.joins import deduplicate_by_name
from dealwake.operators.star import filter_closed_deals
from dealwake.workspace import materialize

_MONTHS_PER_YEAR = 12

# Deal count at which the prior-year month gets a weight of 0.5 in the seasonal factor.
_SHRINKAGE_PRIOR_DEALS = 50

# Trailing window for measuring year-over-year growth, and the cap on the resulting growth factor.
_GROWTH_MONTHS = 6
_MAX_GROWTH = 1.25


def forecast_revenue(
    deals: DataFrame, products: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Return forecast and actual revenue for up to twelve ``months`` starting at ``first_month``.

    The forecast is the series' trailing twelve-month mean times a seasonality and growth factor. The factor
    is pooled across all series because a single series is too noisy to estimate it from. Deals closed in or
    after ``first_month`` affect only ``actual_revenue``.
    """
    if not 1 <= months <= _MONTHS_PER_YEAR:
        raise ValueError(f"Can forecast 1 to {_MONTHS_PER_YEAR} months, not {months}")
    close_date = F.date_from_unix_date("close_date")
    offset = (
        (F.year(close_date) - first_month.year) * _MONTHS_PER_YEAR
        + F.month(close_date)
        - first_month.month
    )
    monthly = materialize(
        filter_closed_deals(deals)
        .groupBy("product", offset.alias("offset"))
        .agg(F.count("*").alias("deals"), money_sum("close_value").alias("revenue"))
        .join(deduplicate_by_name(products, "product", "series").dropna(), "product")
    )
    factors = F.lit(_compute_pooled_factors(monthly, months))

    def sum_revenue_between(start: int, end: int) -> Column:
        return amount_or_zero(
            F.sum(F.when(F.col("offset").between(start, end), F.col("revenue")))
        )

    per_series = monthly.groupBy("series").agg(
        F.min("offset").alias("first_offset"),
        (
            sum_revenue_between(-_MONTHS_PER_YEAR, -1).cast("double") / _MONTHS_PER_YEAR
        ).alias("level"),
        F.array(*(sum_revenue_between(step, step) for step in range(months))).alias(
            "actuals"
        ),
    )
    with_history = per_series.where(F.col("first_offset") < 0)
    return with_history.select(
        "series", "level", F.posexplode("actuals").alias("ahead", "actual_revenue")
    ).select(
        "series",
        F.add_months(F.lit(first_month.replace(day=1)), "ahead").alias("month_start"),
        "actual_revenue",
        F.greatest(F.col("level") * F.get(factors, "ahead"), F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    )


def _compute_pooled_factors(monthly: DataFrame, months: int) -> list[float]:
    """Compute each forecast month's multiplier on the trailing-year mean from the last 24 monthly totals."""
    totals = (
        monthly.where(F.col("offset").between(-2 * _MONTHS_PER_YEAR, -1))
        .groupBy("offset")
        .agg(
            F.sum("deals").alias("deals"),
            amount_or_zero(F.sum("revenue")).cast("double").alias("revenue"),
        )
        .collect()
    )
    deal_counts = {row.offset: row.deals for row in totals}
    revenue = {row.offset: row.revenue for row in totals}

    def sum_revenue(start: int, num_months: int) -> float:
        return sum(
            revenue.get(offset, 0.0) for offset in range(start, start + num_months)
        )

    level = sum_revenue(-_MONTHS_PER_YEAR, _MONTHS_PER_YEAR) / _MONTHS_PER_YEAR
    prior_year_revenue = sum_revenue(-_MONTHS_PER_YEAR - _GROWTH_MONTHS, _GROWTH_MONTHS)
    growth = (
        sum_revenue(-_GROWTH_MONTHS, _GROWTH_MONTHS) / prior_year_revenue
        if prior_year_revenue > 0
        else 1.0
    )
    growth = min(max(growth, 1 / _MAX_GROWTH), _MAX_GROWTH)

    def compute_factor(prior_offset: int) -> float:
        weight = deal_counts.get(prior_offset, 0) / (
            deal_counts.get(prior_offset, 0) + _SHRINKAGE_PRIOR_DEALS
        )
        return (
            1 + weight * (growth * sum_revenue(prior_offset, 1) / level - 1)
            if level > 0
            else 1.0
        )

    return [compute_factor(step - _MONTHS_PER_YEAR) for step in range(months)]
