"""Parse landed responses into typed supplier, item and order records, or reject them with a reason.

A *record* is a response for one supplier, item or order, keyed by shop, entity and external id.
Overlapping polls and late or duplicate rows produce multiple records per key. They are applied in
*fetch order*, regardless of arrival order.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import Expression, as_column
from tillbook.functions.money import MONEY, PRICE
from tillbook.functions.payload import (
    Amount,
    Field,
    Identifier,
    Integer,
    FieldType,
    LocalTime,
    ObjectList,
    ObjectSchema,
    Text,
    is_set,
    with_payload,
)
from tillbook.functions.stock import QUANTITY
from tillbook.operators.groups import last_per_key, union_all
from tillbook.operators.joins import lacking
from tillbook.session import run_concurrently, materialize, repartition_across_cores
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import QUARANTINE, RESPONSE_FIELDS, Table

KEY = ["backend_id", "external_id"]
RECORD_KEY = ["backend_id", "entity", "external_id"]
FETCH_ORDER = ["ingest_ts", "response_id"]
RESPONSE_COLUMNS = ["response_id", *RESPONSE_FIELDS]

# Shop API schemas. The first field of each entity is its id.
ORDER_LINE_SCHEMA = ObjectSchema(
    [
        Field("ORDER_D_NO", "line_number", Identifier()),
        Field("ITEM_ID", "item_number", Identifier()),
        Field("ITEM_NAME", "name", Text()),
        Field("QUANTITY", "quantity", Amount(QUANTITY)),
        Field("TEIKA", "price_unit", Amount(PRICE)),
        Field("SHIRE_PRICE", "cost", Amount(PRICE)),
    ]
)
ENTITY_SCHEMAS = {
    "supplier": ObjectSchema(
        [
            Field("TORIHIKISAKI_ID", "supplier_number", Identifier()),
            Field("TORIHIKISAKI_CD", "code", Text(), required=True),
            Field("TORIHIKISAKI_NAME", "name", Text(), required=True),
        ]
    ),
    "item": ObjectSchema(
        [
            Field("ITEM_ID", "item_number", Identifier()),
            Field("ITEM_CD", "code", Text()),
            Field("ITEM_NAME", "name", Text(), required=True),
            Field("TEIKA", "list_price", Amount(PRICE)),
            Field("SHIRE_PRICE", "cost", Amount(PRICE)),
            Field("TORIHIKISAKI_ID", "source_supplier_id", Identifier()),
            Field("REGIST_DATE", "registered_ts", LocalTime()),
            Field("UPDATE_DATE", "updated_ts", LocalTime()),
        ]
    ),
    "order": ObjectSchema(
        [
            Field("ORDER_NO", "order_number", Identifier()),
            Field("ORDER_DISP_NO", "name", Text()),
            Field("KESSAI_ID", "payment_method", Integer()),
            Field("SEND_DATE", "send_ts", LocalTime()),
            Field("CANCEL_DATE", "cancel_ts", LocalTime()),
            Field("FREE_ITEM1", "has_free_item", FieldType()),
            Field("IS_TEIKI_HEADER_FLG", "is_subscription_header", FieldType()),
            Field("REGIST_DATE", "registered_ts", LocalTime()),
            Field("UPDATE_DATE", "updated_ts", LocalTime()),
            Field("COUPON_WARIBIKI", "coupon", Amount(MONEY)),
            Field(
                "order_details", "lines", ObjectList(ORDER_LINE_SCHEMA), required=True
            ),
        ]
    ),
}


def order_eligibility_sql(order_col: str) -> str:
    """Build SQL that returns why a parsed order is ineligible for import, or ``eligible``."""
    return f"""CASE
        WHEN NOT {is_set(f"{order_col}.ORDER_DISP_NO")} THEN 'no_display_number'
        WHEN NOT {is_set(f"{order_col}.SEND_DATE")} THEN 'not_sent'
        WHEN NOT {is_set(f"{order_col}.FREE_ITEM1")} THEN 'no_free_item'
        WHEN {is_set(f"{order_col}.IS_TEIKI_HEADER_FLG")} THEN 'subscription_header'
        ELSE 'eligible' END"""


def validate_records(
    responses: DataFrame,
    entity: str,
    settings: Settings = DEFAULT_SETTINGS,
    rejection_rules: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Decode and validate the records of one entity. Supports batch and streaming input.

    Each row has the response columns, the entity's fields and a rejection ``reason``, which is null
    for valid records. Only rejected records retain their ``body``. Orders also get ``is_eligible``.

    Args:
        rejection_rules: additional rejection reasons, mapped to conditions on the decoded fields.
    """
    schema = ENTITY_SCHEMAS[entity]
    reason_sql = f"""CASE
        WHEN http_status != 200 THEN 'http_error'
        WHEN payload IS NULL THEN 'not_an_object'
        WHEN NOT ({schema.is_complete("payload")}) THEN 'missing_field'
        WHEN NOT ({schema.fits("payload", "typed")}) THEN 'wrong_type'
        WHEN NOT ({schema.makes_sense("typed")}) THEN 'bad_time' END"""
    fields = schema.decode("payload", "typed", settings.time_zone)
    if entity == "order":
        fields.append(f"{order_eligibility_sql('payload')} = 'eligible' AS is_eligible")

    records = responses.where(f"entity = '{entity}' AND external_id IS NOT NULL")
    validated = (
        with_payload(
            repartition_across_cores(records.withColumnRenamed("id", "response_id")),
            schema.raw_type,
        )
        .withColumn("typed", F.from_json("body", schema.value_type))
        .withColumn("reason", F.expr(reason_sql))
    )
    # The explode blocks predicate pushdown, so filters on reason do not repeat the validation. It
    # needs a plain column: if it reads struct fields, Spark's nested pruning adds them to its output.
    validated = validated.withColumn("reason", F.explode(F.array("reason")))
    decoded = validated.selectExpr(*RESPONSE_COLUMNS, "reason", *fields)
    if rejection_rules:
        extra_reasons = (
            F.when(as_column(condition), reason)
            for reason, condition in rejection_rules.items()
        )
        decoded = decoded.withColumn("reason", F.coalesce("reason", *extra_reasons))
    return decoded.withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))


def validate_entities(
    responses: DataFrame, entities: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> list[DataFrame]:
    """Validate several entities' records concurrently and materialize the results for reuse."""
    validated_dfs = (
        validate_records(responses, entity, settings) for entity in entities
    )
    return run_concurrently(
        responses.sparkSession, (partial(materialize, df) for df in validated_dfs)
    )


def sound(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.where("reason IS NULL").drop("reason", "page", "http_status", "body")


def get_latest_valid_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from the latest valid record for each key, by fetch order."""
    return last_per_key(
        sound(records).select(*KEY, *FETCH_ORDER, *fields), KEY, FETCH_ORDER
    )


def get_rejected_records(*validated_dfs: DataFrame) -> DataFrame:
    """Return the full responses that failed validation, deduplicated."""
    rejected_dfs = (
        df.where("reason IS NOT NULL").select(*QUARANTINE.columns)
        for df in validated_dfs
    )
    return union_all(*rejected_dfs).distinct()


def get_new_rejected_records(
    snapshot: Snapshot, *validated_dfs: DataFrame
) -> DataFrame:
    """Return the rejected records that are not yet in the snapshot's quarantine table."""
    return lacking(
        get_rejected_records(*validated_dfs), snapshot.read(QUARANTINE), QUARANTINE.key
    )


def validate_feed(
    responses: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Publish a typed table of valid records per entity and a ``quarantine`` table of rejects."""
    validated_dfs = validate_entities(responses, list(ENTITY_SCHEMAS), settings)
    tables = {QUARANTINE: get_rejected_records(*validated_dfs)}
    for entity, records in zip(ENTITY_SCHEMAS, validated_dfs):
        valid_records = sound(records).distinct()
        tables[Table(entity, dict(valid_records.dtypes), key=("response_id",))] = (
            valid_records
        )
    snapshot = (
        Snapshot.open(responses.sparkSession, folder).stage(replace=tables).publish()
    )
    return {table.name: snapshot.read(table) for table in tables}
