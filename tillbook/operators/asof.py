"""As-of (point-in-time) joins that match each row to the version in effect at its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import Keys, key_list
from tillbook.operators.ordered import OrderedRows, latest


def as_of_join(
    df: DataFrame, versions: DataFrame, on: Keys, time_column: str
) -> DataFrame:
    """Join each row to the latest version of its key at or before its ``time_column`` value.

    Version columns are null for unmatched rows. Versions must be unique per key and timestamp. Both
    inputs are sorted together and scanned once, so the join never fans out to multiple versions.
    """
    join_keys = key_list(on)
    version_key = [*join_keys, time_column]
    values = [name for name in versions.columns if name not in version_key]
    packed = versions.dropna(subset=version_key).select(
        *version_key, F.struct(*values).alias("_version")
    )
    timeline = df.unionByName(packed, allowMissingColumns=True)

    # The hash is only a salt that spreads rows with the same key and timestamp across partitions.
    order_by = [time_column, F.isnull("_version"), F.xxhash64(*df.columns)]
    matched = (
        OrderedRows.by(timeline, order_by, per=join_keys)
        .scan(_match=latest("_version"))
        .rows
    )
    return matched.where("_version IS NULL").select(*df.columns, "_match.*")
