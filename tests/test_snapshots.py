"""Tests for atomic snapshot publishing and ledger validation on load."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.books import write_dump
from tests.support import physical_plan, rows, sorted_rows
from tillbook import Ledger
from tillbook.session import session_defaults, get_shared_folder
from tillbook.sources.load import LoadError, compact, load_ledger, read_dump
from tillbook.sources.markers import PublishConflict
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import PARTNER, Table

NOTES = Table("note", {"id": "bigint", "text": "string", "owner": "string"})


@pytest.fixture
def store(spark, tmp_path):
    """Return a published snapshot of a two-file table, at a path that needs URI escaping."""
    snapshot = Snapshot.open(spark, str(tmp_path / "帳簿 100%"))
    for id in (1, 2):
        note_df = spark.sql(f"SELECT {id} AS id, 'old' AS text, 'me' AS owner")
        snapshot = snapshot.stage(append={NOTES: note_df})
    return snapshot.publish()


def test_staged_changes_are_isolated_until_published(spark, store):
    staged = store.stage(
        append={NOTES: spark.sql("SELECT 3 AS id")}, notes={"batch": 1}
    )
    assert staged.read(NOTES).count() == 3
    assert Snapshot.open(spark, store.folder).read(NOTES).count() == 2
    staged.publish()
    reopened = Snapshot.open(spark, store.folder)
    assert (reopened.version, reopened.notes, reopened.read(NOTES).count()) == (
        2,
        {"batch": 1},
        3,
    )
    assert store.read(NOTES).count() == 2


def test_merge_overwrites_only_given_columns_and_last_write_wins(spark, store):
    merged = store.stage(
        merge={NOTES: spark.sql("VALUES (2, NULL), (3, 'new') AS t(id, text)")}
    )
    assert sorted_rows(merged.read(NOTES)) == [
        (1, "old", "me"),
        (2, None, "me"),
        (3, "new", None),
    ]
    updates_df = spark.sql(
        "VALUES (1, NULL), (3, 'you'), (4, 'nobody') AS t(id, owner)"
    )
    result_df = merged.stage(update={NOTES: updates_df}).publish().latest().read(NOTES)
    assert sorted_rows(result_df) == [
        (1, "old", None),
        (2, None, "me"),
        (3, "new", "you"),
    ]


def test_small_change_to_large_table_writes_only_changed_rows(spark, tmp_path):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    notes_df = spark.range(200_000, numPartitions=16)
    snapshot = (
        Snapshot.open(spark, str(tmp_path)).stage(append={NOTES: notes_df}).publish()
    )
    subset_df = spark.range(0, 200_000, 2000)
    updated = snapshot.stage(merge={NOTES: subset_df.selectExpr("id", "'x' text")})
    assert updated.read(NOTES).where("text = 'x'").count() == 100
    updated = updated.stage(
        update={NOTES: subset_df.selectExpr("id", "'me' owner")}
    ).publish()
    assert count_rows_on_disk() == 200_100
    counts = sorted_rows(updated.read(NOTES).groupBy("text", "owner").count())
    assert counts == [(None, None, 199_900), ("x", "me", 100)]


def test_reading_updated_table_avoids_sort_and_prunes_columns(spark, store):
    updated = store.stage(
        update={NOTES: spark.sql("SELECT 1 AS id, 'you' AS owner")}
    ).publish()
    filtered_df = updated.read(NOTES).where("owner = 'me'").select("id")
    plan = physical_plan(filtered_df)
    assert "Sort" not in plan and "text#" not in plan
    assert rows(filtered_df) == [(2,)]


def test_last_merge_wins_even_for_null_key(spark, store):
    for text in "ab":
        notes_df = spark.sql(
            f"SELECT explode(array(1, NULL)) AS id, '{text}' AS text, 'me' AS owner"
        )
        store = store.stage(merge={NOTES: notes_df}).publish()
    store = store.stage(
        update={NOTES: spark.sql("SELECT NULL AS id, 'c' AS text")}
    ).publish()
    assert sorted_rows(store.read(NOTES), "id text") == [
        (None, "b"),
        (1, "b"),
        (2, "old"),
    ]


def test_commit_marker_does_not_grow_across_batches(spark, store):
    for text in "abcd":
        update_df = spark.sql(f"SELECT 1 AS id, '{text}' AS text")
        store = store.stage(update={NOTES: update_df}).publish()
    assert sorted_rows(store.latest().read(NOTES)) == [(1, "d", "me"), (2, "old", "me")]
    markers = sorted(Path(store.folder, "_versions").glob("[0-9]*.json"))
    assert (
        len(markers) == 5 and len({marker.read_text() for marker in markers[1:]}) == 1
    )


def test_uncommitted_writes_from_failed_job_are_never_visible(
    spark, store, monkeypatch
):
    def fail_commit(*args, **kwargs):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr("tillbook.sources.snapshot.commit_marker", fail_commit)
        store.stage(append={NOTES: spark.sql("SELECT 3 AS id")}).publish()
    assert sorted_rows(store.latest().read(NOTES), "id") == [(1,), (2,)]
    store.latest().stage(append={NOTES: spark.sql("SELECT 4 AS id")}).publish()
    assert sorted_rows(store.latest().read(NOTES), "id") == [(1,), (2,), (4,)]
    assert not store.latest().stage(replace={NOTES: spark.range(1)}).publish().abandoned


def test_two_writers_cannot_publish_the_same_version(store):
    store.publish()
    with pytest.raises(PublishConflict):
        store.publish()


def test_combining_parallel_steps_keeps_all_changes_and_rejects_duplicate_note_keys(
    spark, store
):
    changes_df = spark.sql("SELECT 1 AS id, 'new' AS text")
    merged = store.stage(merge={NOTES: changes_df})
    updated = store.stage(update={NOTES: changes_df.withColumnRenamed("text", "owner")})
    appended = store.stage(append={NOTES: changes_df.selectExpr("3 AS id", "text")})
    combined = store.combined(merged, updated, appended)
    expected = [(1, "new", "new"), (2, "old", "me"), (3, "new", None)]
    assert sorted_rows(combined.read(NOTES)) == expected
    assert sorted_rows(combined.publish().read(NOTES)) == expected
    with pytest.raises(ValueError, match="note"):
        store.combined(store.stage(notes={"last": 1}), store.stage(notes={"last": 1}))


def test_dump_is_read_only(spark, make_ledger):
    with pytest.raises(ValueError, match="read-only"):
        make_ledger().stage(append={PARTNER: spark.sql("SELECT 2 AS id")})


def test_branch_requires_files_and_discovers_partition_columns(spark, tmp_path):
    dump_path = str(tmp_path / "dump")
    branch_path = str(tmp_path / "branch")
    with pytest.raises(FileNotFoundError):
        Ledger.open(spark, dump_path).branch(branch_path)
    spark.sql("SELECT 1L AS id, 'A' AS ref").write.partitionBy("ref").parquet(
        PARTNER.path_in(dump_path)
    )
    assert rows(Ledger.open(spark, dump_path)["partner"], "id ref") == [(1, "A")]
    assert rows(
        Ledger.open(spark, dump_path).branch(branch_path).latest()["partner"], "id ref"
    ) == [(1, "A")]


def test_failed_load_leaves_previous_version_readable(spark, tmp_path):
    folder = str(tmp_path / "ledger")
    valid_tables = read_dump(spark, write_dump(tmp_path / "good"))
    load_ledger(spark, valid_tables, folder)

    # Deliberately invalid: a duplicate id and a partner with a null name.
    invalid_dump = write_dump(
        tmp_path / "bad", partner=[{"id": 5}, {"id": 5}, {"id": 6, "name": None}]
    )
    with pytest.raises(
        LoadError, match=r"id is repeated \(1\); partner.name is null \(1\)"
    ):
        load_ledger(spark, {PARTNER: read_dump(spark, invalid_dump)[PARTNER]}, folder)

    ledger = Ledger.open(spark, folder)
    assert ledger.version == 1 and rows(ledger["partner"], "id") == [(1,)]
    assert rows(compact(ledger)["partner"]) == rows(valid_tables[PARTNER])


def test_load_pushes_null_checks_down_to_parquet(spark, tmp_path, monkeypatch):
    # Deliberately invalid: two partners with a null id, one of which also has a null name.
    invalid_dump = write_dump(
        tmp_path, partner=[{"id": None}, {"id": None, "name": None}, {"id": 6}]
    )
    partners_df = read_dump(spark, invalid_dump)[PARTNER]
    plans = []

    def capture_plan_and_collect(df, original_collect=type(partners_df).collect):
        plans.append(physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(partners_df), "collect", capture_plan_and_collect)
    expected_error = (
        r"id is null \(2\); partner.id is repeated \(1\); partner.name is null \(1\)"
    )
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with pytest.raises(LoadError, match=expected_error):
            load_ledger(spark, {PARTNER: partners_df}, str(tmp_path / "ledger"))
    assert "Or(IsNull(id),IsNull(name))" in "".join(plans)


def test_read_dump_rejects_missing_or_mistyped_columns(spark, tmp_path):
    path = PARTNER.path_in(write_dump(tmp_path))
    partners = pq.read_table(path).drop_columns("ref")
    pq.write_table(partners.set_column(0, "id", partners["id"].cast("string")), path)
    with pytest.raises(
        LoadError, match="id is string, expected bigint; partner.ref is missing"
    ):
        read_dump(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
