"""Jobs over the archive about users and demand: retention, companions, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import customers
from ordertally.plans.archive import VALID_LINES_SQL
from ordertally.plans.views import archive_orders
from ordertally.plans.views import daily_item_quantity as item_days

# Reference SQL (DuckDB) over the stored tables, used by the tests.
USER_RETENTION_BY_WEEK_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT user_id, day - CAST(isodow(day) - 1 AS INTEGER) AS week
  FROM ({VALID_LINES_SQL}) WHERE user_id IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users
FROM weeks JOIN cohorts USING (user_id) GROUP BY ALL
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (
  SELECT DISTINCT user_id, day, item_id FROM ({VALID_LINES_SQL}) WHERE user_id IS NOT NULL
)
SELECT a.item_id, b.item_id AS companion_id, count(*) AS baskets,
       CAST(row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS INTEGER) AS rank
FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id QUALIFY rank <= 10
"""


def user_retention_by_week(spark: SparkSession, root: str) -> DataFrame:
    """For each week of first orders, the users who order again in each later week."""
    return customers.user_retention_by_week(archive_orders(spark, root))


def items_bought_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every item, the items most often bought by the same user on the same day."""
    return customers.items_bought_together(archive_orders(spark, root), k)


def forecast_item_demand(spark: SparkSession, root: str, from_day: dt.date = dt.date(2024, 3, 18)) -> DataFrame:
    """Expected units of every item on each of the seven days from ``from_day`` on."""
    return customers.forecast_item_demand(item_days(spark, root), from_day)
