"""Predict shop order cancellations so risky orders can be held before goods are purchased."""

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_local
from tillbook.models.quality import QUALITY
from tillbook.operators.joins import lookup
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot

# Use only data available at order time. String and boolean features are one-hot encoded.
FEATURES = {
    "shop": "CAST(backend_id AS string)",
    "payment_method": "CAST(journal_id AS string)",
    "time_of_day": "CAST(hour(ordered_at) DIV 3 AS string)",
    "has_coupon": "coalesce(coupon_lines > 0, false)",
    "size": "log1p(coalesce(goods_lines, 0))",
    "value": "log1p(greatest(goods_amount, 0))",
}

# Default risk score when there is no training data.
EVEN_ODDS = 0.5


def assess_cancellation_risk(
    ledger: Ledger, train_before: date, folder: str
) -> DataFrame:
    """Train on shop orders placed before ``train_before`` and predict ``risk`` for the rest."""
    orders = materialize(order_features(ledger))
    is_training = F.to_date("ordered_at") < train_before
    training = orders.where(is_training)
    held_out = orders.where(~is_training)

    snapshot = train(training, Snapshot.open(ledger.spark, folder))
    scored = materialize(score(held_out, snapshot))
    snapshot.stage(replace={QUALITY: _evaluate_model(scored, training)}).publish()
    return scored.select("sale_id", "is_cancelled", "risk")


def order_features(ledger: Ledger) -> DataFrame:
    """Build the label and features for every shop sale that has an order date."""
    sales = ledger.sales.where("backend_id IS NOT NULL AND date_order IS NOT NULL")
    baskets = ledger.sale_lines.groupBy("sale_id").agg(
        F.expr("count_if(price_unit < 0) AS coupon_lines"),
        F.expr("count_if(price_unit >= 0) AS goods_lines"),
        F.expr("sum(quantity * greatest(price_unit, 0)) AS goods_amount"),
    )
    return (
        sales.join(baskets, "sale_id", "left")
        .withColumn("ordered_at", to_local("date_order", ledger.settings.time_zone))
        .selectExpr(
            "sale_id",
            "is_cancelled",
            "ordered_at",
            "journal_id",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def train(orders: DataFrame, snapshot: Snapshot) -> Snapshot:
    """Fit a logistic regression to labelled ``orders`` and stage it in ``snapshot``."""
    if orders.isEmpty():
        return snapshot.stage(notes={"model": None})
    examples = _hash_features(orders).withColumn(
        "label", F.expr("double(is_cancelled)")
    )
    path = f"{snapshot.folder}/model/{uuid.uuid4().hex}"
    LogisticRegression(regParam=0.01, tol=1e-5).fit(examples).save(path)
    return snapshot.stage(notes={"model": path})


def score(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add a ``risk`` column to ``orders`` using the model saved in ``snapshot``."""
    if snapshot.notes["model"] is None:
        return orders.withColumn("risk", F.lit(EVEN_ODDS))
    scored = LogisticRegressionModel.load(snapshot.notes["model"]).transform(
        _hash_features(orders)
    )
    # Round off floating-point noise caused by nondeterministic summation order during training.
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(*orders.columns, risk.alias("risk"))


def _hash_features(orders: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**13
    )
    return hasher.transform(orders)


def _evaluate_model(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and a baseline of past cancellation rate by payment journal."""
    rate = F.expr("round(avg(double(is_cancelled)), 6) AS rate")
    baseline = F.coalesce("rate", training.agg(rate).scalar())
    label_counts = (
        lookup(scored, training.groupBy("journal_id").agg(rate), "journal_id")
        .select(
            "is_cancelled", F.col("risk").alias("model"), baseline.alias("baseline")
        )
        .unpivot("is_cancelled", ["model", "baseline"], "source", "score")
        .groupBy("source", "score")
        .agg(
            F.expr("count_if(is_cancelled) AS lost"),
            F.expr("count_if(NOT is_cancelled) AS kept"),
        )
    )
    # Scores have six decimal places, which limits each window partition to about a million rows.
    cumulative_negatives = F.sum("kept").over(
        Window.partitionBy("source").orderBy("score")
    )
    auc_by_source = (
        label_counts.withColumn("outranked", cumulative_negatives - F.col("kept") / 2)
        .groupBy("source")
        .agg(
            F.expr(
                "try_divide(sum(lost * outranked), double(sum(lost)) * sum(kept)) AS area"
            ),
            F.expr("sum(lost + kept) AS orders"),
        )
    )
    return auc_by_source.selectExpr(
        "'area_under_roc' AS metric",
        "max(IF(source = 'model', area, NULL)) AS model",
        "max(IF(source = 'baseline', area, NULL)) AS baseline",
        "coalesce(max(orders), 0) AS held_out_rows",
    )
