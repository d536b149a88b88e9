"""Strict decoding of JSON response bodies, entirely inside the JVM.

Spark's typed JSON reader coerces types: it accepts ``"12"`` as a decimal and ``12`` as a string.
Each body is therefore also parsed as variants, which preserve the JSON type. Validation uses both
a field's *raw* variant and its typed *value*; parsing twice is much cheaper than casting variants.
The helpers take and return SQL strings so they can be nested in higher-order array functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

# Sentinel the shops send for a null timestamp.
ZERO_TIME = "0000-00-00 00:00:00"
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"

# JSON values treated as unset. Note that the strings "0", " " and "false" count as set.
UNSET_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}", f'"{ZERO_TIME}"')


def with_payload(responses: DataFrame, data_type: str) -> DataFrame:
    """Parse ``body`` into a ``payload`` column, null unless it is exactly one ``data_type`` value.

    ``data_type`` is a variant, or an array or struct of variants. Spark's parser ignores trailing
    content, so the body is parsed between two sentinels in a three-element array. The sentinels
    hold the body's own hash, which it cannot contain, so a body cannot close the array or open
    another undetected.
    """
    prefix, suffix, accessor = _get_json_wrapper(DataType.fromDDL(data_type))
    sentinel = f"""'{prefix}"', _hash, '"{suffix}'"""
    parsed = f"""from_json(
        concat('{{"_values":[', {sentinel}, ',', body, ',', {sentinel}, ']}}'),
        '_values array<{data_type}>, _corrupt string',
        map('columnNameOfCorruptRecord', '_corrupt',
            'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    sentinel_checks = (
        f"try_cast({accessor.format(f'get(_values, {i})')} AS string) = _hash"
        for i in (0, 2)
    )
    is_single_value = (
        f"_corrupt IS NULL AND array_size(_values) = 3 AND {_all_of(sentinel_checks)}"
    )
    # The generator blocks predicate pushdown, so each body is parsed once, not once per reference.
    return (
        responses.selectExpr("*", "sha2(body, 256) AS _hash")
        .selectExpr("*", f"inline(array({parsed}))")
        .selectExpr(
            *responses.columns,
            f"IF({is_single_value}, get(_values, 1), NULL) AS payload",
        )
    )


def _get_json_wrapper(data_type: DataType) -> tuple[str, str, str]:
    """Return a JSON prefix and suffix to wrap a string as ``data_type``, and SQL to unwrap it."""
    if isinstance(data_type, StructType):
        return f'{{"{data_type.names[0]}":', "}", f"{{}}.{data_type.names[0]}"
    return (
        ("[", "]", "get({}, 0)") if isinstance(data_type, ArrayType) else ("", "", "{}")
    )


def is_present(raw: str) -> str:
    """Check that a variant is neither missing nor JSON null."""
    return f"({raw} IS NOT NULL AND NOT is_variant_null({raw}))"


def is_set(raw: str) -> str:
    """Check that a variant is present and not one of ``UNSET_VALUES``."""
    unset_literals = ", ".join(f"'{text}'" for text in UNSET_VALUES)
    return f"coalesce(to_json({raw}) NOT IN ({unset_literals}), false)"


class FieldType:
    """Base field type. Accepts any value and decodes to a boolean indicating whether it is set."""

    parsed_as = "string"

    def fits(self, raw: str, value: str) -> str:
        """Check that a present field has the expected JSON type."""
        return "true"

    def makes_sense(self, value: str) -> str:
        """Check that a present, correctly typed field has a valid value."""
        return "true"

    def decode(self, raw: str, value: str, time_zone: str) -> str:
        """Decode a field that passed type and value validation."""
        return is_set(raw)


class Text(FieldType):
    """A JSON string."""

    def fits(self, raw: str, value: str) -> str:
        return f"schema_of_variant({raw}) = 'STRING'"

    def decode(self, raw: str, value: str, time_zone: str) -> str:
        return value


class LocalTime(Text):
    """A timestamp in the shop's time zone, decoded to UTC."""

    def makes_sense(self, value: str) -> str:
        is_valid = f"{value} RLIKE r'{TIME_PATTERN}' AND try_cast({value} AS timestamp_ntz) IS NOT NULL"
        return f"{value} = '{ZERO_TIME}' OR ({is_valid})"

    def decode(self, raw: str, value: str, time_zone: str) -> str:
        local_ts = f"try_cast(nullif({value}, '{ZERO_TIME}') AS timestamp_ntz)"
        return f"convert_timezone('{time_zone}', 'UTC', {local_ts})"


class Integer(FieldType):
    """A JSON integer that fits in 64 bits."""

    parsed_as = "bigint"

    def fits(self, raw: str, value: str) -> str:
        return f"{value} IS NOT NULL"

    def decode(self, raw: str, value: str, time_zone: str) -> str:
        return value


class Identifier(Integer):
    """A shop's integer id, decoded to the decimal string that the ledger stores."""

    def decode(self, raw: str, value: str, time_zone: str) -> str:
        return f"CAST({value} AS string)"


@dataclass(frozen=True)
class Amount(FieldType):
    """A JSON number that can be cast losslessly to the decimal ``data_type``."""

    data_type: str
    parsed_as = "decimal(28,10)"

    def fits(self, raw: str, value: str) -> str:
        # The typed value is already rounded, so also check the raw number for extra decimal places.
        is_lossless = f"""try_cast({value} AS {self.data_type}) = {value}
            AND to_json({raw}) NOT RLIKE r'\\.\\d{{10,}}$'
            AND try_cast({raw} AS double) = double({value})"""
        return (
            f"schema_of_variant({raw}) != 'STRING' AND coalesce({is_lossless}, false)"
        )

    def decode(self, raw: str, value: str, time_zone: str) -> str:
        return f"try_cast({value} AS {self.data_type})"


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON field to its output column."""

    source: str
    name: str
    kind: FieldType
    required: bool = False


@dataclass(frozen=True)
class ObjectSchema:
    """The fields to validate and decode in a JSON object. Unknown fields are ignored."""

    fields: Sequence[Field]

    @property
    def raw_type(self) -> str:
        """The struct DDL for parsing the fields as variants."""
        return (
            f"struct<{', '.join(f'{field.source}: variant' for field in self.fields)}>"
        )

    @property
    def value_type(self) -> str:
        """The struct DDL for parsing the fields as typed values."""
        return f"struct<{', '.join(f'{f.source}: {f.kind.parsed_as}' for f in self.fields)}>"

    def is_complete(self, raw: str) -> str:
        """Check that every required field is present."""
        return _all_of(
            is_present(f"{raw}.{f.source}") for f in self.fields if f.required
        )

    def fits(self, raw: str, values: str) -> str:
        """Check that every present field has the expected JSON type."""
        field_refs = (
            (f.kind, f"{raw}.{f.source}", f"{values}.{f.source}") for f in self.fields
        )
        return _all_of(
            f"NOT {is_present(r)} OR ({kind.fits(r, v)})" for kind, r, v in field_refs
        )

    def makes_sense(self, values: str) -> str:
        """Check that every present field has a valid value."""
        field_refs = ((field.kind, f"{values}.{field.source}") for field in self.fields)
        return _all_of(
            f"{v} IS NULL OR ({kind.makes_sense(v)})" for kind, v in field_refs
        )

    def decode(self, raw: str, values: str, time_zone: str) -> list[str]:
        """Return an aliased SQL expression that decodes each field."""
        return [
            f"{f.kind.decode(f'{raw}.{f.source}', f'{values}.{f.source}', time_zone)} AS {f.name}"
            for f in self.fields
        ]


@dataclass(frozen=True)
class ObjectList(FieldType):
    """A JSON array of objects with the same schema."""

    shape: ObjectSchema

    @property
    def parsed_as(self) -> str:
        return f"array<{self.shape.value_type}>"

    def fits(self, raw: str, value: str) -> str:
        element_check = (
            f"entry IS NOT NULL AND {self.shape.fits('entry', f'get({value}, place)')}"
        )
        checks = f"transform({self._entries(raw)}, (entry, place) -> {element_check})"
        return f"coalesce(NOT array_contains({checks}, false), false)"

    def makes_sense(self, value: str) -> str:
        return f"forall({value}, entry -> {self.shape.makes_sense('entry')})"

    def decode(self, raw: str, value: str, time_zone: str) -> str:
        fields = self.shape.decode(
            f"get({self._entries(raw)}, place)", "entry", time_zone
        )
        return f"transform({value}, (entry, place) -> struct({', '.join(fields)}))"

    def _entries(self, raw: str) -> str:
        return f"try_cast({raw} AS array<{self.shape.raw_type}>)"


def _all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"
