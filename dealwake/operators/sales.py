"""Sales analytics: open deal counts, rankings and running revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwake.catalog import LOST, WON
from dealwake.functions.money import TOTAL_TYPE, money_sum, amount_or_zero
from dealwake.operators.joins import deduplicate_by_name, union_by_name
from dealwake.operators.star import filter_closed_deals
from dealwake.operators.timeline import Timeline, previous_non_null, sum_before
from dealwake.workspace import materialize


def open_deals_by_day(deals: DataFrame) -> DataFrame:
    """Count each product's open deals on every day that one of its deals was engaged or closed.

    Deals that closed before their engagement date are excluded. The running sum is computed over daily
    counts, so each window partition has at most one row per day regardless of deal volume.
    """
    engage_date = F.col("engage_date")
    close_date = F.col("close_date")
    valid_deals = deals.where(
        engage_date.isNotNull() & (close_date.isNull() | (close_date >= engage_date))
    )
    events = valid_deals.unpivot(
        "product", ["engage_date", "close_date"], "event", "day"
    ).dropna(subset="day")
    daily_counts = events.groupBy(
        "product", F.date_from_unix_date("day").alias("day")
    ).agg(
        F.count_if(F.col("event") == "engage_date").alias("engaged"),
        F.count_if(F.col("event") == "close_date").alias("closed"),
    )
    running_window = (
        Window.partitionBy("product")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_counts.withColumn(
        "open_deals", F.sum(F.col("engaged") - F.col("closed")).over(running_window)
    )


def agent_scorecard(deals: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Return wins, losses, closed revenue, sales cycle and office rank per agent, including agents with no deals."""
    days_to_close = F.col("close_date").cast("bigint") - F.col("engage_date")
    agent_metrics = deals.groupBy("sales_agent").agg(
        F.count_if(F.col("deal_stage") == WON).alias("won"),
        F.count_if(F.col("deal_stage") == LOST).alias("lost"),
        money_sum(F.when(F.col("close_date").isNotNull(), F.col("close_value"))).alias(
            "total_revenue"
        ),
        F.avg(F.when(days_to_close >= 0, days_to_close)).alias("mean_days_to_close"),
    )
    agents = deduplicate_by_name(
        sales_teams, "sales_agent", "manager", "regional_office"
    )
    scorecards = agents.join(agent_metrics, "sales_agent", "left").select(
        *agents.columns,
        F.coalesce("won", F.lit(0)).alias("won"),
        F.coalesce("lost", F.lit(0)).alias("lost"),
        F.try_divide("won", F.col("won") + F.col("lost")).alias("win_rate"),
        amount_or_zero("total_revenue").alias("total_revenue"),
        "mean_days_to_close",
    )

    # Office is a low-cardinality key, so rank with a Timeline to avoid large window partitions. Agents with
    # equal revenue share the rank of the first row in their tie group.
    starts_tie_group = ~F.col("revenue_above").eqNullSafe(F.col("total_revenue"))
    group_rank = F.when(starts_tie_group, F.col("agents_above") + 1)
    with_sort_key = materialize(scorecards).withColumn(
        "shortfall", -F.col("total_revenue")
    )
    ranked = (
        Timeline.of(with_sort_key, ["regional_office"], ["shortfall", "sales_agent"])
        .scan(
            agents_above=sum_before(F.lit(1)),
            revenue_above=previous_non_null(F.col("total_revenue")),
        )
        .scan(shared_place=previous_non_null(group_rank))
    )
    return ranked.rows.select(
        *scorecards.columns,
        F.coalesce(group_rank, "shared_place").cast("int").alias("office_rank"),
    )


def top_accounts_by_sector(
    deals: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top accounts by closed revenue in each sector, with their share of the sector's total.

    Spark applies the limit in each map task before the shuffle, so a large sector is never fully sorted.
    """
    deals_with_value = filter_closed_deals(deals).where(
        F.col("close_value").isNotNull()
    )
    totals = deals_with_value.groupBy("account").agg(
        money_sum("close_value").alias("total_revenue")
    )
    totals = totals.join(deduplicate_by_name(accounts, "account", "sector"), "account")

    rank_window = Window.partitionBy("sector").orderBy(
        F.desc("total_revenue"), "account"
    )
    top_accounts = totals.withColumn(
        "position", F.row_number().over(rank_window)
    ).where(F.col("position") <= top_n)
    sector_totals = totals.groupBy(F.col("sector").alias("_sector")).agg(
        F.sum("total_revenue").alias("sector_revenue")
    )
    share = F.try_divide(
        F.col("total_revenue").cast("double"), F.col("sector_revenue").cast("double")
    )
    return top_accounts.join(
        sector_totals, F.col("sector").eqNullSafe(F.col("_sector"))
    ).select(
        "sector", "position", "account", "total_revenue", share.alias("sector_share")
    )


def running_revenue(deals: DataFrame, trailing_days: int = 90) -> DataFrame:
    """Return each closed deal with its account's running revenue, trailing revenue and days since the previous deal.

    The trailing sum is computed over daily totals, so its frame has at most ``trailing_days`` rows. To avoid a
    join, each daily result is unioned into the timeline just before that day's deals and forward-filled.
    """
    amounts = filter_closed_deals(deals).where("account IS NOT NULL")
    amounts = amounts.select(
        "id", "account", "close_date", amount_or_zero("close_value").alias("amount")
    )

    close_date = F.col("close_date")
    trailing_window = (
        Window.partitionBy("account")
        .orderBy(close_date.cast("bigint"))
        .rangeBetween(1 - trailing_days, 0)
    )
    daily_totals = amounts.groupBy("account", close_date).agg(
        F.sum("amount").alias("amount")
    )
    daily_totals = materialize(
        daily_totals.select(
            "account", close_date, F.sum("amount").over(trailing_window).alias("recent")
        )
    )

    is_deal = F.isnotnull("id")
    timeline = Timeline.of(
        union_by_name([amounts, daily_totals]), ["account"], ["close_date", "id"]
    ).scan(
        earlier=sum_before(F.col("amount")),
        trailing_revenue=previous_non_null(F.col("recent")),
        last_close=previous_non_null(F.when(is_deal, close_date)),
    )
    return timeline.rows.where(is_deal).select(
        "id",
        "account",
        F.date_from_unix_date(close_date).alias("close_date"),
        (F.col("earlier") + F.col("amount")).cast(TOTAL_TYPE).alias("running_revenue"),
        F.col("trailing_revenue").cast(TOTAL_TYPE),
        (close_date - F.col("last_close")).alias("days_since_previous"),
    )
