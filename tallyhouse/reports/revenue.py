"""Revenue breakdown reports. Unlike the marts, these reports count each purchase once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import net_cents, to_money, round_cents
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.models.marts import fan_out_factor
from tallyhouse.models.staging import stage_user_columns
from tallyhouse.models.users import (
    current_plans,
    drop_null_user_ids,
    aggregate_user_spend,
)
from tallyhouse.operators.joins import left_join_all, salted_join
from tallyhouse.operators.running import following, preceding, with_running_aggregates
from tallyhouse.operators.sets import distinct_keys, count_rows_per_key
from tallyhouse.schemas import PURCHASE_RANGES
from tallyhouse.session import run_in_parallel, materialize
from tallyhouse.sources.raw import read_raw, read_deduplicated_feed


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net revenue by the country, state and city of each buyer's latest profile.

    ``depth`` is the rollup level, from 0 (grand total) to 3 (city).
    """
    geo_columns = ["country", "state", "city"]
    locations = stage_user_columns(
        read_raw(spark, data_dir, "user"), ["user_id", *geo_columns]
    )
    user_spend = aggregate_user_spend(read_raw(spark, data_dir, "subscription_details"))
    totals = (
        user_spend.join(locations, "user_id", "left")
        .rollup(*geo_columns)
        .agg(
            (len(geo_columns) - F.bit_count(F.grouping_id()))
            .cast("bigint")
            .alias("depth"),
            F.sum("purchases").alias("purchases"),
            F.count("user_id").alias("users"),
            to_money(F.sum("net_cents")).alias("net_revenue"),
        )
    )
    non_empty_totals = totals.filter(F.col("purchases") > 0)
    return non_empty_totals.select(
        "depth", *geo_columns, "purchases", "users", "net_revenue"
    )


def revenue_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each user's net revenue equally across their bank and card type combinations."""
    sources = {
        "banks": read_raw(spark, data_dir, "bank").select("user_id", "bank_name"),
        "types": read_raw(spark, data_dir, "credit_card").select(
            "user_id", "credit_card_type"
        ),
    }
    dimensions = run_in_parallel(
        spark, lambda name: materialize(sources[name].distinct()), sources
    )
    payers = _read_payer_spend(spark, data_dir).join(
        count_rows_per_key(dimensions, "user_id"), "user_id", "left"
    )
    allocations = payers.select(
        "user_id", (F.col("net_cents") / fan_out_factor(list(dimensions))).alias("part")
    )
    return (
        left_join_all(materialize(allocations), list(dimensions.values()), "user_id")
        .groupBy("bank_name", "credit_card_type")
        .agg(F.count("*").alias("users"), (F.sum("part") / 100).alias("allocated_net"))
    )


def top_users_per_plan(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users by net revenue within each current plan, including ties."""
    plans = current_plans(read_raw(spark, data_dir, "subscription"))
    payers = _read_payer_spend(spark, data_dir).join(plans, "user_id")
    net_revenue = to_money(F.col("net_cents"))
    # Spark pushes the rank limit into each task, so only each partition's top rows are shuffled.
    revenue_rank = F.rank().over(Window.partitionBy("plan").orderBy(net_revenue.desc()))
    return (
        payers.withColumn("position", revenue_rank)
        .filter(F.col("position") <= top_n)
        .select(
            "plan",
            F.col("position").cast("bigint"),
            "user_id",
            F.col("priced").alias("purchases"),
            net_revenue.alias("net_revenue"),
        )
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users with positive net revenue and compute cumulative user and revenue shares.

    Users with equal revenue get the same rank and shares.
    """
    user_spend = drop_null_user_ids(_read_payer_spend(spark, data_dir))
    payers = materialize(
        user_spend.select(
            "user_id", round_cents(F.col("net_cents")).alias("cents")
        ).filter("cents > 0")
    )
    totals_by_amount = payers.groupBy("cents").agg(
        F.count("*").alias("users"), F.sum("cents").alias("sum")
    )
    running_totals = with_running_aggregates(
        totals_by_amount,
        [],
        ["cents"],
        users_above=following(F.sum, "users"),
        users_below=preceding(F.sum, "users"),
        sum_above=following(F.sum, "sum"),
        sum_below=preceding(F.sum, "sum"),
    )
    cumulative_users = zero_if_null("users_above") + F.col("users")
    cumulative_cents = zero_if_null("sum_above") + F.col("sum")
    ranked_amounts = running_totals.select(
        "cents",
        (F.col("cents") / 100).alias("net_revenue"),
        (zero_if_null("users_above") + 1).alias("position"),
        (cumulative_users / (cumulative_users + zero_if_null("users_below"))).alias(
            "user_share"
        ),
        (cumulative_cents / (cumulative_cents + zero_if_null("sum_below"))).alias(
            "revenue_share"
        ),
    )
    return salted_join(payers, ranked_amounts, "cents").drop("cents")


def weekly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the week-over-week change in synced net revenue by buyer movement.

    Weeks start on Monday, and the first is the ``opening`` balance. In later weeks, ``movement`` is
    new, returned, expanded, steady, contracted or lapsed. Buyers with a purchase in the raw table
    are never new, and purchases without a user are ``unattributed``. A week's ``change`` values sum
    to its revenue minus the previous week's. A week is ``complete`` if the feed fully covers it; in
    the current week, buyers who have not purchased again yet are ``pending`` rather than lapsed.
    """
    day = F.col("day")
    week = F.col("week")
    cents = F.col("cents")
    prev_cents = F.col("before")
    purchases = read_deduplicated_feed(spark, data_dir, "subscription_details")
    weekly_spend = materialize(
        purchases.select(
            "user_id", F.to_date("written_at").alias("day"), net_cents().alias("cents")
        )
        .dropna(subset=["cents"])
        .groupBy("user_id", F.date_sub(day, F.weekday(day)).alias("week"))
        .agg(
            F.sum(cents).alias("cents"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
    )
    first_day, last_day = map(
        F.lit, weekly_spend.agg(F.min("first"), F.max("last")).first()
    )
    existing_buyers = distinct_keys(
        [read_raw(spark, data_dir, "subscription_details")], "user_id"
    )

    # Each buyer's window partition has at most one row per week.
    user_window = Window.partitionBy("user_id").orderBy("week")
    buyer_weeks = weekly_spend.join(
        existing_buyers.withColumn("known", F.lit(True)), "user_id", "left"
    ).withColumns(
        {
            "pause": F.datediff(week, F.lag(week).over(user_window)),
            "before": F.lag(cents).over(user_window),
            "missed_week": F.nullif(
                F.date_add(week, 7), F.lead(week).over(user_window)
            ),
        }
    )
    gap_days = F.col("pause")
    missed_week = F.col("missed_week")
    is_unattributed = F.isnull("user_id")
    active_movement = (
        F.when(week <= first_day, "opening")
        .when(is_unattributed, "unattributed")
        .when(gap_days.isNull() & F.isnull("known"), "new")
        .when(~gap_days.eqNullSafe(7), "returned")
        .when(cents > prev_cents, "expanded")
        .when(cents < prev_cents, "contracted")
        .otherwise("steady")
    )
    inactive_movement = (
        F.when(is_unattributed, "unattributed")
        .when(F.date_add(missed_week, 7) > last_day, "pending")
        .otherwise("lapsed")
    )
    delta_cents = cents - F.when(gap_days == 7, prev_cents).otherwise(0)
    movements = F.stack(
        F.lit(2),
        week,
        active_movement,
        delta_cents,
        missed_week,
        inactive_movement,
        -cents,
    )
    return (
        buyer_weeks.select("user_id", movements.alias("week", "movement", "cents"))
        .filter(week <= last_day)
        .groupBy("week", "movement")
        .agg(F.count("user_id").alias("users"), to_money(F.sum(cents)).alias("change"))
        .withColumn("complete", (week >= first_day) & (F.date_add(week, 7) <= last_day))
    )


def discount_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, order quantities and loss share by plan and discount band (width 10)."""
    discount = F.col("discount_amount")
    rating = F.col("rating")
    valid_rating = F.when(rating.between(*PURCHASE_RANGES["rating"]), rating)
    user_totals = (
        read_raw(spark, data_dir, "subscription_details")
        .filter(discount.between(*PURCHASE_RANGES["discount_amount"]))
        .groupBy("user_id", (F.ceil(F.ceil(discount) / 10) * 10).alias("band"))
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col("revenue") < discount).alias("losses"),
            F.sum(F.col("quantity").cast("double")).alias("units"),
            F.count("quantity").alias("with_quantity"),
            F.sum(valid_rating).alias("stars"),
            F.count(valid_rating).alias("rated"),
        )
    )
    return (
        user_totals.join(
            current_plans(read_raw(spark, data_dir, "subscription")), "user_id", "left"
        )
        .groupBy("plan", "band")
        .agg(
            F.sum("purchases").alias("purchases"),
            (F.sum("losses") / F.sum("purchases")).alias("loss_share"),
            F.try_divide(F.sum("units"), F.sum("with_quantity")).alias("avg_quantity"),
            F.sum("rated").alias("rated"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        )
    )


def _read_payer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend totals for users who have at least one purchase with non-null net revenue."""
    return aggregate_user_spend(
        read_raw(spark, data_dir, "subscription_details")
    ).filter(F.col("priced") > 0)
