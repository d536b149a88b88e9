"""Forecast weekly demand per product for purchasing.

Product-level sales are noisy while total sales are stable, so the forecast is top-down: recent total
weekly demand multiplied by the product's exponentially weighted share of long-term demand.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.functions.dates import local_date
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.models.quality import QUALITY
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import DATE, ID, Table

RECENT_WEEKS = 26
HALF_LIFE_DAYS = 182

DEMAND_FORECAST = Table(
    "demand_forecast",
    {
        "product_id": ID,
        "week_start": DATE,
        "actual_qty": QUANTITY_TOTAL,
        "forecast_qty": "double",
    },
    key=("product_id", "week_start"),
)


def forecast_demand(
    ledger: Ledger, first_week: date, folder: str, weeks: int = 4
) -> DataFrame:
    """Forecast weekly demand starting at ``first_week``, using only earlier orders.

    ``actual_qty`` is the demand already recorded in the ledger for each forecast week.
    """
    demand = materialize(_demand_by_product(ledger, first_week, weeks))
    scale_expr = f"try_divide(greatest(sum(recent), 0) / {RECENT_WEEKS}, sum(weight))"
    forecast = F.round(
        F.col("weight") * F.zeroifnull(demand.selectExpr(scale_expr).scalar()), 6
    )
    forecasts = demand.withColumn("forecast_qty", forecast).selectExpr(
        "*", "posexplode(coming) AS (week, actual_qty)"
    )
    metrics = forecasts.selectExpr(
        "'root_mean_squared_error' AS metric",
        "sqrt(avg(pow(forecast_qty - actual_qty, 2))) AS model",
        f"sqrt(avg(pow(recent / {RECENT_WEEKS} - actual_qty, 2))) AS baseline",
        "count(*) AS held_out_rows",
    )
    output = forecasts.withColumn(
        "week_start", F.date_add(F.lit(first_week), F.col("week") * 7)
    )
    snapshot = Snapshot.open(ledger.spark, folder)
    published = snapshot.stage(
        replace={DEMAND_FORECAST: output, QUALITY: metrics}
    ).publish()
    return published.read(DEMAND_FORECAST)


def _demand_by_product(ledger: Ledger, first_week: date, weeks: int) -> DataFrame:
    """Aggregate time-decayed, recent and forecast-period demand for products with prior sales."""
    day = F.datediff(
        local_date("date_order", ledger.settings.time_zone), F.lit(first_week)
    )
    sales = ledger.sales.where("state IN ('sale', 'done')").select(
        "sale_id", day.alias("day")
    )
    decayed_qty = f"CAST(quantity * pow(2, day / {HALF_LIFE_DAYS}) AS decimal(28,9))"
    weekly_actuals = (
        total(
            "quantity",
            QUANTITY_TOTAL,
            where=f"day BETWEEN {7 * week} AND {7 * week + 6}",
        )
        for week in range(weeks)
    )
    return (
        ledger.sale_lines.where("price_unit >= 0")
        .join(sales, "sale_id")
        .groupBy("product_id")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr(
                f"greatest(double(sum(IF(day < 0, {decayed_qty}, 0))), 0D) AS weight"
            ),
            total(
                "quantity", "double", f"day BETWEEN {-7 * RECENT_WEEKS} AND -1"
            ).alias("recent"),
            F.array(*weekly_actuals).alias("coming"),
        )
        .where("first_day < 0")
    )
