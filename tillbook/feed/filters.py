"""User-defined filter conditions for landed records and shop listing requests."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.feed.cursors import since_cursors
from tillbook.feed.records import (
    RECORD_KEY,
    ENTITY_SCHEMAS,
    validate_records,
    get_latest_valid_records,
)
from tillbook.functions.dates import timestamp_ntz_literal, to_local
from tillbook.functions.payload import Amount, Field, Integer, LocalTime, Text
from tillbook.operators.groups import union_all
from tillbook.sources.ledger import Ledger

# Comparison symbol -> (Python operator, API operator name), and the time format sent to the API.
OPERATORS = {
    "=": (operator.eq, "equals"),
    "<": (operator.lt, "less_than"),
    "<=": (operator.le, "less_than_equals"),
    ">": (operator.gt, "more_than"),
    ">=": (operator.ge, "more_than_equals"),
}
API_TIME_FORMAT = "YYYY/MM/DD HH24:MI:SS"


@dataclass(frozen=True)
class Compare:
    """A comparison of an API field with a literal. Timestamps are local; nulls never match."""

    field: str
    operator: str
    value: int | Decimal | str | datetime

    def test(self, entity: str, time_zone: str) -> Column:
        """Return the condition as a boolean column over validated ``entity`` records."""
        field = _get_comparable_field(entity, self.field)
        column = F.col(field.name)
        literal = F.lit(self.value)
        if isinstance(field.kind, LocalTime):
            column = to_local(column, time_zone)
            literal = timestamp_ntz_literal(self._moment)
        elif isinstance(field.kind, Integer):
            column = column.cast("bigint")
        return F.coalesce(OPERATORS[self.operator][0](column, literal), F.lit(False))

    def query(self, entity: str) -> dict:
        """Return the condition in the listing API's query format."""
        predicate = {"column": self.field, "operator": OPERATORS[self.operator][1]}
        if isinstance(_get_comparable_field(entity, self.field).kind, LocalTime):
            timestamp = f"{self._moment:%Y/%m/%d %H:%M:%S}"
            return predicate | {"to_char_format": API_TIME_FORMAT, "value": timestamp}
        return predicate | {"value": str(self.value)}

    @property
    def _moment(self) -> datetime:
        return datetime.fromisoformat(str(self.value))


@dataclass(frozen=True)
class ConditionGroup:
    """Conditions combined with AND or OR. See ``all_of`` and ``any_of``."""

    needs_all: bool
    conditions: tuple["Compare | Group", ...]

    def test(self, entity: str, time_zone: str) -> Column:
        """Return the condition as a boolean column over validated ``entity`` records."""
        predicates = (
            condition.test(entity, time_zone) for condition in self.conditions
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, F.lit(self.needs_all))

    def query(self, entity: str) -> dict:
        """Return the condition in the listing API's query format."""
        operands = [condition.query(entity) for condition in self.conditions]
        return {"operator": "and" if self.needs_all else "or", "operand": operands}


Condition = Compare | ConditionGroup
Filters = Mapping[str, Condition]


def all_of(*conditions: Condition) -> ConditionGroup:
    """Combine conditions with AND. An empty group matches every record."""
    return ConditionGroup(True, conditions)


def any_of(*conditions: Condition) -> ConditionGroup:
    """Combine conditions with OR. An empty group matches no records."""
    return ConditionGroup(False, conditions)


def changed_since(local_time: datetime) -> ConditionGroup:
    """Match items or orders that were registered or updated at or after ``local_time``."""
    return any_of(
        *(Compare(field, ">=", local_time) for field in ("REGIST_DATE", "UPDATE_DATE"))
    )


def parse_condition(declared: list | dict) -> Condition:
    """Parse ``[field, operator, value]``, ``{"all": [...]}`` or ``{"any": [...]}`` from JSON."""
    if isinstance(declared, list):
        return Compare(*declared)
    ((group_type, conditions),) = declared.items()
    return {"all": all_of, "any": any_of}[group_type](*map(parse_condition, conditions))


def filter_records(ledger: Ledger, responses: DataFrame, filters: Filters) -> DataFrame:
    """Return the keys whose latest valid record passes the shop's cursor and the entity's filter.

    ``to_import`` is false for ineligible orders.
    """

    def filter_entity(entity: str) -> DataFrame:
        predicate = filters.get(entity, all_of()).test(
            entity, ledger.settings.time_zone
        )
        to_import = F.col("is_eligible") if entity == "order" else F.lit(True)
        records = validate_records(responses, entity, ledger.settings)
        ts_cols = [
            name for name in ("registered_ts", "updated_ts") if name in records.columns
        ]
        flagged = records.withColumns({"passes": predicate, "to_import": to_import})
        return get_latest_valid_records(
            flagged, "entity", "passes", "to_import", *ts_cols
        ).where("passes")

    filtered = since_cursors(ledger, union_all(*map(filter_entity, ENTITY_SCHEMAS)))
    return filtered.select(*RECORD_KEY, "response_id", "to_import")


def _get_comparable_field(entity: str, name: str) -> Field:
    for field in ENTITY_SCHEMAS[entity].fields:
        if field.source == name and isinstance(field.kind, (Text, Integer, Amount)):
            return field
    raise ValueError(f"{entity} has no text, number or time called {name}")
