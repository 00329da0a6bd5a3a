"""Publishing the finance marts as views in development and as tables in production."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.marts import (
    MART_SOURCES,
    MARTS,
    select_mart_columns,
    plan_totals,
)
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.refresh import build_tables, warehouse_tables
from tallyhouse.session import run_in_parallel, materialize
from tallyhouse.sources.raw import read_raw_tables
from tallyhouse.sources.warehouse import FINANCE, STAGING, Warehouse, schema_name

# The materialization and target layer of the marts in each environment.
PUBLICATIONS = {"dev": ("view", None), "prod": ("table", FINANCE)}

# Views must be defined in SQL. This reimplements ``marts.plan_totals`` over the stored staging
# tables, so the views reflect every refresh without scanning the fanned-out fact table. Amounts
# are summed in cents.
MART_VIEW_SQL = """
WITH priced AS (
    SELECT user_id,
           if(rint(revenue * 100) / 100 = revenue, rint(revenue * 100), revenue * 100) AS gross,
           if(rint(discount_amount * 100) / 100 = discount_amount,
              rint(discount_amount * 100), discount_amount * 100) AS discount
    FROM {subscription_details}
),
spent AS (
    SELECT user_id,
           sum(gross - discount) AS net,
           sum(discount) AS discount,
           count(discount) AS discounts
    FROM priced
    GROUP BY user_id
),
instruments AS (
    SELECT user_id,
           greatest(sum(card), 1D) * greatest(sum(stripe), 1D) * greatest(sum(bank), 1D) AS copies
    FROM (
        SELECT user_id, 1 AS card, 0 AS stripe, 0 AS bank FROM {credit_card}
        UNION ALL SELECT user_id, 0, 1, 0 FROM {stripe}
        UNION ALL SELECT user_id, 0, 0, 1 FROM {bank}
    )
    GROUP BY user_id
),
by_subscription AS (
    SELECT subscription_id,
           sum(net * coalesce(copies, 1)) AS net,
           sum(discount * coalesce(copies, 1)) AS discount,
           sum(discounts * coalesce(copies, 1)) AS discounts
    FROM spent
    LEFT JOIN instruments USING (user_id)
    JOIN {subscription} AS own
      ON xxhash64(own.user_id) = xxhash64(spent.user_id) AND own.user_id = spent.user_id
    GROUP BY subscription_id
)
SELECT plan, {measure}
FROM by_subscription
JOIN (SELECT subscription_id, plan, count(*) AS paired_rows FROM {subscription} GROUP BY ALL)
USING (subscription_id)
GROUP BY plan
"""

MART_VIEW_MEASURES = {
    "top_subscription_plan": "sum(net * paired_rows) / 100 AS total_net_revenue",
    "avg_discount_amount_by_plan": (
        "try_divide(sum(discount * paired_rows), sum(discounts * paired_rows))"
        " / 100 AS avg_discount_amount"
    ),
}


def publish(
    raw_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    materialization: str,
    layer: str | None,
) -> dict[str, DataFrame]:
    """Create or replace both marts as views or tables, depending on ``materialization``."""
    if materialization == "table":
        totals = materialize(select_mart_columns(plan_totals(raw_tables)))
        return {
            name: warehouse.save(build(totals), name, layer)
            for name, build in MARTS.items()
        }
    if materialization != "view":
        raise ValueError(
            f"Marts are published as 'view' or 'table', not as {materialization!r}"
        )

    staged = {source: f"stg_{source}" for source in MART_SOURCES}
    build_tables(
        raw_tables,
        warehouse,
        [t for t in warehouse_tables() if t.name in staged.values()],
    )
    full_names = {
        source: warehouse.full_name(table, STAGING) for source, table in staged.items()
    }
    return {
        name: warehouse.save_view(
            MART_VIEW_SQL.format(measure=measure, **full_names), name, layer
        )
        for name, measure in MART_VIEW_MEASURES.items()
    }


def publish_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish both marts in both environments and return the union of their rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_tables = read_raw_tables(spark, data_dir, MART_SOURCES)

    def publish_to_env(env: str) -> DataFrame:
        materialization, layer = PUBLICATIONS[env]
        published = publish(
            raw_tables, warehouse.in_environment(env), materialization, layer
        )
        return union_all(
            df.select(
                *map(F.lit, [env, schema_name(layer), materialization, mart]), "*"
            ).toDF("env", "schema_name", "kind", "mart", "plan", "amount")
            for mart, df in published.items()
        )

    return union_all(run_in_parallel(spark, publish_to_env, PUBLICATIONS).values())
