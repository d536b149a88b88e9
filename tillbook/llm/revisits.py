"""Resolve "not modified" WARC revisit records to the original responses stored by the crawler."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.warc import canonicalize_url
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import OrderedRows, latest
from tillbook.session import materialize

# Headers that a 304 response must not update (RFC 9111, 3.1 and 3.2): those that describe the
# stored payload, followed by the hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-length",
    "content-type",
    "content-encoding",
    "content-range",
    "content-md5",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-connection",
    "proxy-authenticate",
    "te",
    "trailer",
    "upgrade",
)

_IS_FULL_RESPONSE = (
    "warc_type = 'response' AND http_status = 200 AND truncated IS NOT TRUE"
)
_IS_REVISIT = (
    "warc_type = 'revisit' AND endswith(profile, 'server-not-modified')"
    " OR warc_type IN ('revisit', 'response') AND http_status = 304"
)
# Composite key that distinguishes records even when their ids are missing or reused.
_CAPTURE = (
    "struct(record_id, xxhash64(target_uri, date, payload) AS content) AS capture"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Reconstruct the full response for each not-modified revisit.

    A revisit is a record with that profile or any 304 response. It is joined to the latest strictly
    earlier complete 200 response with the same canonical URL, breaking ties by highest record id.
    The join sorts only headers, and partitions stay balanced even when URLs are skewed.

    The two records must then match on the strongest validator they share: the payload digest, then
    the ETag (weak comparison), then Last-Modified. Digests are compared only if they use the same
    algorithm and encoding. The revisit's headers replace stored headers of the same name, except
    for ``PROTECTED_HEADERS`` and those listed in its ``Connection`` header.

    The output has one row per revisit row, including duplicates, and is empty if there are none.
    ``outcome`` is one of the following; only the first two include headers and a payload.

    - ``validated``, or ``unvalidated`` if the two records have no validator in common.
    - ``validator_mismatch``: the page changed in between, and that capture is missing.
    - ``no_earlier_response``, or ``malformed`` if the revisit has no usable URL or date.

    Args:
        records: the output of ``parse_records``. Any field may be null.

    Returns:
        ``record_id``, ``target_uri``, ``canonical_url``, ``date``, ``outcome``, ``original_id``,
        ``original_date``, the merged ``http_headers`` and the full ``payload``.
    """
    revisits = _join_originals(records)
    is_match = _validators_match(F.col("own"), F.col("original"))
    outcome = (
        F.when(F.expr("canonical_url IS NULL OR date IS NULL"), "malformed")
        .when(F.isnull("original"), "no_earlier_response")
        .when(is_match.isNull(), "unvalidated")
        .when(is_match, "validated")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome").isin("validated", "unvalidated")
    merged_headers = _merge_headers(
        F.col("original.http_headers"), F.col("own.http_headers")
    )
    resolved = revisits.withColumn("outcome", outcome).select(
        "own.capture.record_id",
        "target_uri",
        "canonical_url",
        "date",
        "outcome",
        F.col("original.capture.record_id").alias("original_id"),
        F.col("original.date").alias("original_date"),
        F.when(is_resolved, merged_headers).alias("http_headers"),
        # Unresolved revisits use their own capture as the join key to avoid skew.
        F.when(is_resolved, F.col("original.capture"))
        .otherwise(F.col("own.capture"))
        .alias("key"),
    )
    payloads = (
        records.where(_IS_FULL_RESPONSE)
        .selectExpr(_CAPTURE, "payload")
        .toDF("key", "payload")
    )
    joined = lookup(resolved, payloads.dropDuplicates(["key"]), "key").drop("key")
    return joined.withColumn("payload", F.when(is_resolved, F.col("payload")))


def _join_originals(records: DataFrame) -> DataFrame:
    """As-of join each revisit's metadata (``own``) to that of its ``original`` response."""
    validators = [value.alias(name) for name, value in _cache_validators().items()]
    headers = F.coalesce("http_headers", F.array()).alias("http_headers")
    timeline = materialize(
        records.select(
            F.expr(
                f"CASE WHEN {_IS_FULL_RESPONSE} THEN true WHEN {_IS_REVISIT} THEN false END AS is_full"
            ),
            canonicalize_url(F.col("target_uri")).alias("canonical_url"),
            "date",
            "target_uri",
            F.struct(F.expr(_CAPTURE), "date", headers, *validators).alias("own"),
        )
    ).where("NOT is_full OR is_full AND canonical_url IS NOT NULL AND date IS NOT NULL")
    # Revisits sort first on equal timestamps, so they match only strictly earlier responses.
    ordered = OrderedRows.by(
        timeline, ["date", "is_full", "own.capture"], per="canonical_url"
    )
    return ordered.scan(original=latest("IF(is_full, own, NULL)")).rows.where(
        "NOT is_full"
    )


def _cache_validators() -> dict[str, Column]:
    def get_header(name: str) -> Column:
        matches = F.filter(
            "http_headers", lambda header: F.lower(header["name"]) == name
        )
        return F.get(matches, 0)["value"]

    # Some crawlers record the digest of a 304's own empty body; this is its SHA-1 (base32 or hex).
    empty_sha1_pattern = (
        "3i42h3s6nnfq2msvx7xzkyayscx5qbyj|da39a3ee5e6b4b0d3255bfef95601890afd80709"
    )
    digest = F.lower("payload_digest")
    return {
        "digest": F.when(~digest.rlike(empty_sha1_pattern), digest),
        "etag": F.regexp_replace(get_header("etag"), "^W/", ""),
        "last_modified": get_header("last-modified"),
    }


def _validators_match(revisit: Column, original: Column) -> Column:
    """Compare two records on their strongest common validator. Return null if there is none."""

    def digest_format(record: Column) -> Column:
        algorithm = F.regexp_extract(record.digest, "^([^:]*):", 1)
        return F.struct(algorithm, F.length(record.digest))

    return F.coalesce(
        F.when(
            digest_format(revisit) == digest_format(original),
            revisit.digest == original.digest,
        ),
        revisit.etag == original.etag,
        revisit.last_modified == original.last_modified,
    )


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Append the unprotected ``updates`` to ``stored``, dropping the headers they replace."""

    def name(header: Column) -> Column:
        return F.lower(header["name"])

    def is_protected(header: Column) -> Column:
        def marks_hop_by_hop(other: Column) -> Column:
            options = F.split(F.lower(other["value"]), r"\s*,\s*")
            return (name(other) == "connection") & F.array_contains(
                options, name(header)
            )

        return name(header).isin(*PROTECTED_HEADERS) | F.exists(
            updates, marks_hop_by_hop
        ).eqNullSafe(True)

    def should_keep(old: Column) -> Column:
        return ~F.exists(
            updates, lambda new: name(new).eqNullSafe(name(old))
        ) | is_protected(old)

    return F.concat(
        F.filter(stored, should_keep), F.filter(updates, lambda new: ~is_protected(new))
    )
