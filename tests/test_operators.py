"""Test generic operators against brute-force results, with skewed keys and many partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, rows, sorted_rows, stored_plans
from tillbook.operators.asof import as_of_join
from tillbook.operators.graphs import connected_components, trace_to_roots
from tillbook.operators.joins import semi_join, lacking, lookup, upsert
from tillbook.operators.ordered import (
    SLICE,
    OrderedRows,
    lead_row,
    latest,
    number_large_groups,
    number_rows,
    lag_row,
    running_count,
    running_sum,
)


@pytest.fixture(scope="module")
def skewed():
    """Return (key, step, value) rows, about half on one hot key, with null keys and values."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b", "c", ""]
    return [
        (
            rng.choice(keys),
            step,
            rng.choice([None] * 8 + [-3, 7]) if step < 150 else None,
        )
        for step in rng.sample(range(400), 400)
    ]


def test_scan_matches_sequential_reference(spark, spread_out, skewed):
    df = spark.createDataFrame(skewed, "key string, step int, value int")
    ordered = OrderedRows.by(df, ["step"], per="key")
    scanned = ordered.scan(
        count=running_count(),
        total=running_sum("value"),
        seen=latest("value"),
        before=lag_row("step"),
        after=lead_row("step"),
    )

    expected = []
    sorted_input = sorted(skewed, key=lambda row: (row[0] is not None, row[0], row[1]))
    for _, group in groupby(sorted_input, key=lambda row: row[0]):
        _, steps, values = zip(*group)
        for i, (lag, step, lead) in enumerate(
            zip([None, *steps], steps, [*steps[1:], None])
        ):
            non_null = [value for value in values[: i + 1] if value is not None]
            expected.append(
                (
                    step,
                    i + 1,
                    sum(non_null),
                    non_null[-1] if non_null else None,
                    lag,
                    lead,
                )
            )
    assert (
        rows(scanned.rows, "step count total seen before.step after.step") == expected
    )

    partition_sizes = [
        row["count"] for row in ordered.sliced.groupBy(SLICE).count().collect()
    ]
    assert ordered.split_groups and max(partition_sizes) < len(skewed) / 4


def test_scan_ignores_filtered_out_rows(spark, spread_out):
    ordered = OrderedRows.by(spark.range(200), ["id"]).where("id IN (3, 120, 199)")
    scanned = ordered.scan(
        place=running_count(), before=lag_row("id"), after=lead_row("id")
    )
    assert rows(scanned.rows, "place before.id id after.id") == [
        (1, None, 3, 120),
        (2, 3, 120, 199),
        (3, 120, 199, None),
    ]


def test_rows_are_numbered_across_partitions(spark, spread_out):
    numbered_df = number_rows(spark.range(300), [F.desc("id")], "place")
    assert rows(numbered_df) == [(299 - i, i + 1) for i in range(300)]


def test_number_large_groups_starts_each_group_at_one(spark, spread_out, skewed):
    df = spark.createDataFrame(skewed, "key string, step int, value int")
    numbered_df = number_large_groups(df, ["step"], "place", ["key"])
    sorted_input = sorted(skewed, key=lambda row: (row[0] is not None, row[0], row[1]))
    assert rows(numbered_df, "step place") == [
        (
            step,
            sum(
                other_key == key and other_step <= step
                for other_key, other_step, _ in skewed
            ),
        )
        for key, step, _ in sorted_input
    ]


def test_number_large_groups_scans_sorted_rows_once(spark, skewed, monkeypatch):
    df = spark.createDataFrame(skewed, "key string, step int, value int")
    plans = []

    def spy_on_collect(collected_df, original_collect=type(df).collect):
        plans.append(physical_plan(collected_df))
        return original_collect(collected_df)

    monkeypatch.setattr(type(df), "collect", spy_on_collect)
    with stored_plans(plans.append):
        number_large_groups(df, ["step"], "place", ["key"])
    assert "".join(plans).count("FileScan") == 1


@pytest.mark.parametrize("copies", [0, 40])
def test_number_large_groups_handles_empty_input_and_duplicates(
    spark, spread_out, copies
):
    duplicates = [(key, step) for key in (None, "") for step in (None, 1)] * copies
    df = spark.createDataFrame(duplicates, "key string, step int")
    assert rows(number_large_groups(df, ["step"], "place", ["key"]), "key place") == [
        (key, i + 1) for key in (None, "") for i in range(2 * copies)
    ]


def test_ordered_rows_handles_empty_input(spark):
    ordered = (
        OrderedRows.by(spark.range(0), ["id"])
        .numbered("place")
        .scan(total=running_sum("id"))
    )
    assert ordered.count == 0 and rows(ordered.rows) == []


def test_as_of_join_matches_latest_version_at_or_before_event_time(
    spark, spread_out, skewed
):
    versions = [
        (key, step // 2, value) for key, step, value in skewed if step % 14 == 0
    ]
    events = [(key, step // 2, step) for key, step, _ in skewed] + [("hot", None, -1)]
    joined_df = as_of_join(
        spark.createDataFrame(events, "key string, time int, event int"),
        spark.createDataFrame(versions, "key string, time int, value int"),
        "key",
        "time",
    )

    def get_value_as_of(key, time):
        if key is None or time is None:
            return None
        return max(
            ((t, v) for k, t, v in versions if k == key and t <= time),
            default=(0, None),
        )[1]

    expected = sorted(
        (event, get_value_as_of(key, time)) for key, time, event in events
    )
    assert sorted_rows(joined_df, "event value") == expected


def test_connected_components_handles_chain_star_self_loops_and_reverse_edges(
    spark, spread_out
):
    chain = list(range(100, 400))
    star = list(range(1000, 1200))
    random.Random(2).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (7, 7),
        (-1, 8),
        (8, -1),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted_rows(components_df, "nodes") == [
        ([-1, 8],),
        ([7],),
        (sorted(chain),),
        (star,),
    ]


def test_trace_to_roots_resolves_deep_chain_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 40)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 102), (200, 200)]
    roots_df = trace_to_roots(
        spark.createDataFrame(chain + cycles, "node bigint, parent bigint")
    )
    assert sorted_rows(roots_df) == [
        *((node, 0, node) for node, _ in chain),
        *((node, None, None) for node, _ in cycles),
    ]


def test_semi_and_anti_joins_are_complementary_with_null_and_duplicate_keys(spark):
    left_df = spark.sql("VALUES (1), (1), (2), (NULL) AS t(key)")
    right_df = spark.sql("VALUES (1), (1), (NULL) AS t(key)")
    assert sorted_rows(semi_join(left_df, right_df, "key")) == [(1,), (1,)]
    assert sorted_rows(lacking(left_df, right_df, "key")) == [(None,), (2,)]


def test_lookup_allows_skew_join_optimization_unlike_plain_join(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    facts_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "IF(id % 9 = 0, id, 0) AS key"
    )

    def uses_skew_join(join_fn) -> bool:
        totals_df = (
            join_fn(facts_df, facts_df.groupBy("key").count(), "key")
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(totals_df.collect()) == 11_112
        return "skew=true" in physical_plan(totals_df)

    assert uses_skew_join(lookup)
    assert not uses_skew_join(
        lambda left_df, right_df, key: left_df.join(right_df, key, "left")
    )


def test_upsert_overwrites_with_null_and_keeps_unmapped_columns(spark):
    target_df = spark.sql(
        "VALUES (1, 'old', 'a', 'x'), (2, 'old', 'b', 'y') t(id, name, born, own)"
    )
    changes_df = spark.sql(
        "VALUES (1, NULL, 'c'), (3, 'new', 'd') AS t(id, name, born)"
    )
    assert sorted_rows(upsert(target_df, changes_df, "id", keep=["born"])) == [
        (1, None, "a", "x"),
        (2, "old", "b", "y"),
        (3, "new", "d", None),
    ]
