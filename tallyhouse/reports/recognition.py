"""Revenue recognition over the subscription term rather than at billing time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_cents
from tallyhouse.reports.subscribers import purchases_with_subscription
from tallyhouse.sources.warehouse import FINANCE, Warehouse

# Recognition period in days for each term. Revenue for any other term is recognized immediately.
TERM_DAYS = {
    "Weekly": 7,
    "Monthly": 30,
    "Yearly": 365,
    "Quinquennal": 1825,
    "Lifetime": 1825,
}


def revenue_recognition(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the billed, recognized and deferred revenue for each plan and month.

    Each synced purchase is recognized straight-line from its purchase date, over the term of the
    user's subscription at that time. Monthly amounts are allocated in whole cents, so a plan's
    deferred revenue ends at 0.
    """
    purchases = purchases_with_subscription(
        spark, data_dir, ["plan", "subscription_term"]
    )
    days_by_term = F.map_from_arrays(
        F.lit(list(TERM_DAYS)), F.lit(list(TERM_DAYS.values()))
    )
    billings = purchases.dropna(subset=["net_revenue"]).select(
        "plan",
        F.to_date("written_at").alias("first_day"),
        F.coalesce(F.try_element_at(days_by_term, "subscription_term"), F.lit(1)).alias(
            "days"
        ),
        round_cents(F.col("net_revenue") * 100).cast("decimal(28,0)").alias("cents"),
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.save(
        recognition_schedule(billings), "revenue_recognition", FINANCE
    )


def recognition_schedule(billings: DataFrame) -> DataFrame:
    """Build each plan's monthly schedule, recognizing ``cents`` over ``days`` from ``first_day``.

    Each amount splits into a daily rate in whole cents and a remainder, and only the remainder is
    rounded. Billings with the same plan, period and remainder can therefore be pre-aggregated, so
    the number of rows exploded into months does not grow with the number of billings.
    """
    month, first_day, days, remainder = map(
        F.col, ("month", "first_day", "days", "rest")
    )
    billing_groups = (
        billings.withColumn("rest", (F.col("cents") % days).cast("long"))
        .groupBy("plan", "first_day", "days", "rest")
        .agg(F.sum("cents").alias("cents"), F.count("*").alias("billings"))
    )
    daily_cents = ((F.col("cents") - remainder * F.col("billings")) / days).cast(
        "decimal(28,0)"
    )

    def cents_recognized_before(cutoff: Column) -> Column:
        elapsed = F.least(F.greatest(F.datediff(cutoff, first_day), F.lit(0)), days)
        return daily_cents * elapsed + F.col("billings") * F.call_function(
            "div", remainder * elapsed, days
        )

    recognition_month = _explode_months(
        F.trunc(first_day, "month"), F.date_add(first_day, days - 1)
    )
    monthly = (
        billing_groups.withColumn("month", recognition_month)
        .groupBy("plan", "month")
        .agg(
            F.sum(F.when(month <= first_day, F.col("cents")).otherwise(0)).alias(
                "billed"
            ),
            F.sum(
                cents_recognized_before(F.add_months(month, 1))
                - cents_recognized_before(month)
            ).alias("recognized"),
        )
    )
    # Each window partition holds only one row per month.
    plan_window = Window.partitionBy("plan").orderBy("month")
    deferred = F.sum(F.col("billed") - F.col("recognized")).over(plan_window)
    fill_until = F.coalesce(F.date_sub(F.lead(month).over(plan_window), 1), month)
    gap_filled = monthly.withColumns({"deferred": deferred, "until": fill_until})
    gap_filled = gap_filled.withColumn("shown", _explode_months(month, F.col("until")))
    amounts = [
        (
            F.when(F.col("shown") == month, F.col(name)).otherwise(0).cast("double")
            / 100
        ).alias(name)
        for name in ("billed", "recognized", "deferred")
    ]
    return gap_filled.select("plan", F.col("shown").alias("month"), *amounts)


def _explode_months(first_month: Column, last_day: Column) -> Column:
    max_offset = F.months_between(F.trunc(last_day, "month"), first_month).cast("int")
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), max_offset), lambda n: F.add_months(first_month, n)
        )
    )
