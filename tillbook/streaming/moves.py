"""Streaming queries over stock moves. Each move must arrive exactly once, when it is done."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.functions.dates import epoch_micros, timestamp_ntz_literal, to_local
from tillbook.functions.stock import QUANTITY_TOTAL, done_quantity
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import DATE, ID, TIME, Table
from tillbook.streaming.runner import upsert_aggregate, run_available_batches

IS_CUSTOMER_MOVE = """state = 'done' AND direction IN ('outgoing', 'incoming')
                   AND sale_line_id IS NOT NULL AND scheduled_ts IS NOT NULL"""

# Join key: a return matches the shipments of its sale line in the picking that it reverses.
MATCH_KEY = {"sale_line_id": ID, "picking_id": ID}
SHIPMENT = Table(
    "shipment",
    {
        "shipment_move_id": ID,
        **MATCH_KEY,
        "shipped_ts": TIME,
        "shipped_qty": QUANTITY_TOTAL,
    },
    key=("shipment_move_id",),
)
CUSTOMER_RETURN = Table(
    "customer_return",
    {
        "return_move_id": ID,
        **MATCH_KEY,
        "returned_ts": TIME,
        "returned_qty": QUANTITY_TOTAL,
    },
    key=("return_move_id",),
)
RETURN_MATCH = Table(
    "return_match",
    {
        "return_move_id": ID,
        "shipment_move_id": ID,
        "sale_line_id": ID,
        "shipped_ts": TIME,
        "returned_ts": TIME,
        "shipped_qty": QUANTITY_TOTAL,
        "returned_qty": QUANTITY_TOTAL,
    },
    key=("return_move_id", "shipment_move_id"),
)
STORE_WEEK = Table(
    "store_week",
    {
        "partner_id": ID,
        "window_start": DATE,
        "move_count": "bigint",
        "shipped_qty": QUANTITY_TOTAL,
        "returned_qty": QUANTITY_TOTAL,
    },
    key=("partner_id", "window_start"),
)


def match_returns(
    moves: DataFrame, folder: str, return_period_hours: int = 720
) -> DataFrame:
    """Match returns to the shipments they reverse, appending each pair once both have arrived.

    Either side can arrive first, so all shipments must be retained. They are stored as Parquet
    tables, which hold far more than a state store and let the join split a skewed picking.
    Each batch reads only the stored moves within one return period of its own time range.
    """
    return_interval = f"INTERVAL {return_period_hours} HOURS"

    def get_time_bucket(time_col: str) -> Column:
        return F.expr(
            f"{epoch_micros(time_col)} DIV {return_period_hours * 3_600_000_000}"
        )

    def join_shipments(returns: DataFrame, shipments: DataFrame) -> DataFrame:
        # Bucketed range join: compare a return only with shipments in the same or previous bucket.
        buckets = F.explode(
            F.array(get_time_bucket("returned_ts"), get_time_bucket("returned_ts") - 1)
        )
        matched = returns.withColumn("period", buckets).join(
            shipments.withColumn("period", get_time_bucket("shipped_ts")),
            [*MATCH_KEY, "period"],
        )
        return matched.where(
            f"returned_ts BETWEEN shipped_ts AND shipped_ts + {return_interval}"
        )

    def prune_by_time(
        stored: DataFrame, time_col: str, batch: DataFrame, batch_time_col: str
    ) -> DataFrame:
        # Literal bounds are pushed down to the scan, which skips files outside the time range.
        min_ts, max_ts = batch.agg(F.min(batch_time_col), F.max(batch_time_col)).first()
        if min_ts is None:
            return stored.limit(0)
        margin = F.expr(return_interval)
        return stored.where(
            F.col(time_col).between(
                timestamp_ntz_literal(min_ts) - margin,
                timestamp_ntz_literal(max_ts) + margin,
            )
        )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        shipments, returns = (
            batch.where(F.col("direction") == direction)
            .drop("direction")
            .toDF(*table.columns)
            for direction, table in [
                ("outgoing", SHIPMENT),
                ("incoming", CUSTOMER_RETURN),
            ]
        )
        stored_shipments = prune_by_time(
            snapshot.read(SHIPMENT), "shipped_ts", returns, "returned_ts"
        )
        stored_returns = prune_by_time(
            snapshot.read(CUSTOMER_RETURN), "returned_ts", shipments, "shipped_ts"
        )
        new_matches = join_shipments(
            returns, stored_shipments.unionByName(shipments)
        ).unionByName(join_shipments(stored_returns, shipments))
        return snapshot.stage(
            append={
                SHIPMENT: shipments,
                CUSTOMER_RETURN: returns,
                RETURN_MATCH: new_matches,
            }
        )

    picking_id = F.expr(
        "IF(direction = 'outgoing', picking_id, reverses_id) AS picking_id"
    )
    candidates = (
        moves.where(IS_CUSTOMER_MOVE)
        .select(
            "direction",
            "id",
            "sale_line_id",
            picking_id,
            "scheduled_ts",
            done_quantity(),
        )
        .where("picking_id IS NOT NULL")
    )
    state = Snapshot.open(moves.sparkSession, folder)
    return run_available_batches(
        candidates, state, process_batch, RETURN_MATCH.name
    ).read(RETURN_MATCH)


def track_store_shipments(
    moves: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track shipped and returned quantities per store over sliding 7-day windows in local time."""
    weekly_totals = (
        moves.where(f"{IS_CUSTOMER_MOVE} AND partner_id IS NOT NULL")
        .withColumns(
            {
                "done_qty": done_quantity(),
                "local_ts": to_local("scheduled_ts", settings.time_zone),
            }
        )
        .groupBy("partner_id", F.window("local_ts", "7 days", "1 day"))
        .agg(
            F.expr("count(*) AS move_count"),
            total("done_qty", QUANTITY_TOTAL, "direction = 'outgoing'").alias(
                "shipped_qty"
            ),
            total("done_qty", QUANTITY_TOTAL, "direction = 'incoming'").alias(
                "returned_qty"
            ),
        )
    )
    weekly_totals = weekly_totals.withColumn("window_start", F.to_date("window.start"))
    return upsert_aggregate(weekly_totals, STORE_WEEK, folder)
