"""Map external ids to ledger ids in a bucketed table that lookups do not need to shuffle."""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feed.bindings import (
    IMPORT_TARGETS,
    NO_ID,
    get_bindings,
    get_ledger_external_keys,
)
from tillbook.feed.records import FETCH_ORDER, KEY, RECORD_KEY, validate_records, sound
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lookup
from tillbook.session import materialize
from tillbook.sources.files import qualify_path
from tillbook.sources.ledger import Ledger
from tillbook.sources.markers import commit_marker, read_latest_marker
from tillbook.sources.tables import ID, KEY_FIELDS, TIME, Table

# ``claimants`` counts the ledger rows with the key. More than one indicates a ledger data error.
REGISTRY = Table(
    "binding_registry",
    KEY_FIELDS | {"ledger_id": ID, "sync_ts": TIME, "claimants": "bigint"},
    key=tuple(RECORD_KEY),
)
KEYS_PER_BUCKET = 2_000_000
# Bucket by a single concatenated key. In a three-column join, Spark would fold a constant shop or
# entity out of the join keys and could then no longer use the buckets.
_PACKED_KEY = "concat(backend_id, ':', entity, ':', external_id)"

# Maps each entity to the entity it references and the SQL for the array of referenced ids.
REFERENCES = {
    "item": ("supplier", "array(source_supplier_id)"),
    "order": ("item", "lines.item_number"),
}


@dataclass(frozen=True)
class BindingRegistry:
    """A published version of the bindings, with ``rows`` bucketed and sorted by key."""

    rows: DataFrame
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "BindingRegistry":
        """Open the latest registry stored in ``folder`` by any session.

        Spark reads bucketing metadata only from its catalog, so the files are registered as an
        external table. No persistent metastore is required.
        """
        version, marker = read_latest_marker(spark, folder)
        if not version:
            raise FileNotFoundError(f"no bindings have been stored in {folder}")
        path = qualify_path(spark, f"{folder}/{marker['name']}")
        ddl = f"""CREATE TABLE IF NOT EXISTS {_table_name(path)}
            ({REGISTRY.schema}, packed_key string) USING parquet LOCATION {{path}}
            CLUSTERED BY (packed_key) SORTED BY (packed_key) INTO {marker["buckets"]} BUCKETS"""
        spark.sql(ddl, path=path)
        return cls(spark.table(_table_name(path)), marker["buckets"])

    @classmethod
    def store(
        cls, ledger: Ledger, folder: str, buckets: int | None = None
    ) -> "BindingRegistry":
        """Publish the ledger's bindings to ``folder``, unless the stored registry is up to date.

        Args:
            buckets: bucket count (tasks per lookup). Defaults to one per core, or more for many keys.
        """
        spark = ledger.spark
        version = read_latest_marker(ledger.spark, folder)[0]
        current = materialize(
            union_all(
                *(_get_registry_rows(ledger, entity) for entity in IMPORT_TARGETS)
            )
        )
        if version:
            stored = cls.open(spark, folder)
            if buckets in (None, stored.buckets) and stored._holds(current):
                return stored

        cores = spark.sparkContext.defaultParallelism
        buckets = buckets or max(current.count() // KEYS_PER_BUCKET + 1, cores)
        name = f"bindings-{version + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = qualify_path(spark, f"{folder}/{name}")
        writer = _repartition_by_key(current, buckets).write.bucketBy(
            buckets, "packed_key"
        )
        writer.sortBy("packed_key").saveAsTable(
            _table_name(path), format="parquet", path=path
        )
        commit_marker(spark, folder, version + 1, {"name": name, "buckets": buckets})
        return cls.open(spark, folder)

    def join(self, keys: DataFrame, how: str) -> DataFrame:
        """Join ``keys``, which must be unique, to the registry. Only ``keys`` is shuffled."""
        aliases = {name: f"bound_{name}" for name in RECORD_KEY}
        bindings = self.rows.withColumnsRenamed(aliases)
        joined = _repartition_by_key(keys, self.buckets).join(
            bindings, "packed_key", how
        )
        merged = joined.withColumns(
            {name: F.coalesce(name, aliases[name]) for name in aliases}
        )
        return merged.drop("packed_key", *aliases.values())

    def resolve(
        self, df: DataFrame, entity: str, external_id_col: str, ledger_id_col: str
    ) -> DataFrame:
        """Add ``ledger_id_col`` with the ledger id bound to ``external_id_col``, or null.

        Keys are deduplicated before the lookup because a skewed bucket cannot be split.
        """
        distinct_ids = df.select(
            "backend_id", F.col(external_id_col).alias("external_id")
        ).distinct()
        keys = distinct_ids.withColumn("entity", F.lit(entity))
        matched = self.join(keys, "inner").select(*KEY, "ledger_id")
        return lookup(
            df,
            matched.toDF("backend_id", external_id_col, ledger_id_col),
            ["backend_id", external_id_col],
        )

    def usage(self, responses: DataFrame) -> DataFrame:
        """Return the reference count and last reference time of every bound or referenced key."""
        reference_stats = (
            extract_key_references(responses)
            .groupBy(*RECORD_KEY)
            .agg(
                F.expr("count(*) AS mentions"),
                F.expr("max(ingest_ts) AS last_mentioned_ts"),
            )
        )
        joined = self.join(reference_stats, "full").fillna(0, ["claimants", "mentions"])
        return joined.select(*REGISTRY.columns, "mentions", "last_mentioned_ts")

    def _holds(self, expected: DataFrame) -> bool:
        values = F.struct("ledger_id", "sync_ts", "claimants")
        comparison = self.join(
            expected.select(*RECORD_KEY, values.alias("wanted")), "full"
        )
        return comparison.where(~values.eqNullSafe(F.col("wanted"))).isEmpty()


def extract_key_references(responses: DataFrame) -> DataFrame:
    """Return the key and ``ingest_ts`` of each valid record and its item or supplier references."""

    def extract_keys(entity: str) -> DataFrame:
        keys_sql = "array(struct(entity, external_id))"
        if entity in REFERENCES:
            referenced_entity, ids_sql = REFERENCES[entity]
            keys_sql += f""" || transform(filter({ids_sql}, id -> id != '{NO_ID}'),
                                      id -> struct('{referenced_entity}' AS entity, id AS external_id))"""
        records = sound(validate_records(responses, entity))
        return records.selectExpr(*FETCH_ORDER, "backend_id", f"{keys_sql} AS keys")

    deduplicated = union_all(*map(extract_keys, IMPORT_TARGETS)).distinct()
    return deduplicated.selectExpr("backend_id", "inline(keys)", "ingest_ts")


def _get_registry_rows(ledger: Ledger, entity: str) -> DataFrame:
    key_counts = (
        get_ledger_external_keys(ledger, entity)
        .groupBy(*KEY)
        .agg(F.expr("count(*) AS claimants"))
    )
    bindings = (
        get_bindings(ledger, entity)
        .join(key_counts, KEY, "left")
        .fillna(0, ["claimants"])
    )
    return REGISTRY.conform(bindings.withColumn("entity", F.lit(entity)))


def _repartition_by_key(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("packed_key", F.expr(_PACKED_KEY)).repartition(
        buckets, "packed_key"
    )


def _table_name(path: str) -> str:
    return f"{REGISTRY.name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
