"""Segment stores by their shipment, distinct product and return counts.

Uses k-means initialized from equal-sized buckets by shipment count instead of random points. This
makes the result deterministic and never worse than the initial bucketing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedRows
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot

COUNT_COLUMNS = ["shipment_count", "product_count", "return_count"]

# Round averages to this many decimal places, since further digits depend on summation order.
DIGITS = 9

Point = list[float]


def segment_stores(ledger: Ledger, folder: str, n_segments: int = 4) -> DataFrame:
    """Fit k-means, save the scaling and centroids, and assign each store a ``segment``."""
    stores = OrderedRows.by(store_activity(ledger), ["shipment_count", "partner_id"])
    if not stores.count:
        return stores.rows.withColumn("segment", F.lit(1))

    scaling = _fit_scaler(stores.rows)
    bucket_size, remainder = divmod(stores.count, n_segments)
    bucket_ends = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, n_segments)
    ]
    initial_cluster = F.expr(
        " + ".join(["0", *(f"int(place > {end})" for end in bucket_ends)])
    )
    points = stores.numbered("place").rows.withColumn("point", _scale_features(scaling))
    centroids = _refine_centroids(points, initial_cluster, n_segments)

    snapshot = Snapshot.open(ledger.spark, folder)
    snapshot.stage(notes={"scaling": scaling, "centres": centroids}).publish()
    return assign_segments(stores.rows, folder)


def store_activity(ledger: Ledger) -> DataFrame:
    """Count shipments, distinct products and returns for each store with at least one shipment."""
    return (
        ledger.external_moves.where(
            "sale_line_id IS NOT NULL AND partner_id IS NOT NULL"
        )
        .groupBy("partner_id")
        .agg(
            F.expr("count_if(direction = 'outgoing') AS shipment_count"),
            F.expr(
                "count(DISTINCT IF(direction = 'outgoing', product_id, NULL)) AS product_count"
            ),
            F.expr("count_if(direction = 'incoming') AS return_count"),
        )
        .where("shipment_count > 0")
    )


def assign_segments(stores: DataFrame, folder: str) -> DataFrame:
    """Add ``segment``, the 1-based index of the nearest centroid saved in ``folder``."""
    model = Snapshot.open(stores.sparkSession, folder).notes
    scaled = stores.withColumn("point", _scale_features(model["scaling"]))
    return scaled.withColumn(
        "segment", _nearest_centroid(model["centres"])["index"] + 1
    ).drop("point")


def _fit_scaler(stores: DataFrame) -> dict[str, Point]:
    """Compute the mean and standard deviation of each log-transformed count."""
    moments = (
        f"array(round(avg(log1p({name})), {DIGITS}), round(stddev_pop(log1p({name})), {DIGITS}))"
        for name in COUNT_COLUMNS
    )
    return dict(zip(COUNT_COLUMNS, stores.selectExpr(*moments).first()))


def _scale_features(scaling: dict[str, Point]) -> Column:
    return F.array(
        *(
            (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in scaling.items()
        )
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct with the squared ``distance`` and ``index`` of the nearest centroid."""

    def distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centroid)
        )

    exprs = (
        f"struct({distance_sql(c)} AS distance, {i} AS index)"
        for i, c in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(exprs)}))")


def _refine_centroids(
    points: DataFrame, initial_cluster: Column, n_segments: int
) -> list[Point]:
    """Run Lloyd's algorithm until the centroids converge, with one aggregation per iteration."""
    means = F.array(
        *(F.round(F.avg(F.col("point")[i]), DIGITS) for i in range(len(COUNT_COLUMNS)))
    )
    centroids = [
        centroid for _, centroid in points.groupBy(initial_cluster).agg(means).collect()
    ]
    centroids, visited = sorted(centroids), []
    # Check all previous iterations, although only rounding could make the centroids cycle.
    while centroids not in visited:
        visited.append(centroids)
        clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.index")
            .agg(
                means.alias("centre"),
                F.expr("max(struct(nearest.distance, point)) AS farthest"),
            )
            .collect()
        )
        outlier = max(c.farthest for c in clusters)
        needs_seed = len(clusters) < n_segments and outlier.distance > 10**-DIGITS
        # Reseed an empty cluster with the point farthest from its assigned centroid.
        centroids = sorted(
            [c.centre for c in clusters] + ([outlier.point] if needs_seed else [])
        )
    return centroids
