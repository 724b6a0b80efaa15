from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sitetally import scratch
from sitetally.naming import TABLE_NUMBER
from sitetally.scratch import materialize, scratch_scope
from sitetally.sources import commits, tables
from sitetally.sources.commits import (
    ConcurrentWriteError,
    list_commit_numbers,
    read_table,
    restore_commit,
    find_superseded_folders,
    read_table_changes,
)
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import Table, replace_in_tables, save_snapshot
from tests.building import day
from tests.comparing import assert_rows

SCHEMA = "client string, date date, value int"
MONDAY = day("2021-02-01")
TUESDAY = day("2021-02-02")
INITIAL_ROWS = [("a", MONDAY, 1), (None, MONDAY, 2), ("a", TUESDAY, 3)]


@pytest.fixture
def table(spark, output):
    seeded_table = Table(spark, output, StructType.fromDDL(SCHEMA), "date")
    seeded_table.append(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    return seeded_table


def replace(table, rows, scope):
    spark = table.spark
    table.replace(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(scope, "client string, date date"),
    )


def get_data_files(table):
    """Return the data files in the table's current version."""
    return {Path(file) for file in table.read().inputFiles()}


def test_unwritten_table_is_empty(spark, output):
    unwritten_table = Table(spark, output, StructType.fromDDL(SCHEMA), "date")
    assert unwritten_table.read().collect() == []
    assert unwritten_table.read().columns == ["client", "date", "value"]


def test_replace_is_idempotent_and_preserves_other_keys(table):
    for _ in range(2):
        replace(table, [(None, MONDAY, 8), (None, MONDAY, 9)], [(None, MONDAY)])
        assert_rows(
            table.read(),
            [("a", MONDAY, 1), (None, MONDAY, 8), (None, MONDAY, 9), ("a", TUESDAY, 3)],
        )


def test_inserting_new_keys_does_not_rewrite_files(table):
    files_before = get_data_files(table)
    replace(table, [("b", MONDAY, 4)], [("b", MONDAY), ("b", TUESDAY)])
    assert files_before < get_data_files(table)


def test_replace_deletes_key_without_new_rows_even_if_partition_becomes_empty(table):
    replace(table, [], [("a", TUESDAY), ("a", MONDAY)])
    assert_rows(table.read(), [(None, MONDAY, 2)])


def test_rewrite_preserves_columns_missing_from_current_schema(spark, table):
    extra_column_df = spark.createDataFrame([("b", MONDAY, 4)], SCHEMA).withColumn(
        "note", lit("kept")
    )
    table.append(extra_column_df)
    replace(table, [("a", MONDAY, 7)], [("a", MONDAY)])
    assert_rows(
        Table(spark, table.path, extra_column_df.schema, "date").read().dropna(),
        [("b", MONDAY, 4, "kept")],
    )


def test_emptied_partition_accepts_new_rows(table):
    for rows in ([], [("a", TUESDAY, 5)], [("a", TUESDAY, 6)]):
        replace(table, rows, [("a", TUESDAY)])
        assert_rows(table.read().filter(col("date") == TUESDAY), rows)


def test_replace_skips_rows_that_differ_only_in_audit_columns(spark, table):
    audited_table = Table(spark, table.path, table.schema, "date", stamps=("value",))
    files_before = get_data_files(table)
    replace(
        audited_table,
        [("a", MONDAY, 9), ("b", MONDAY, 9)],
        [("a", MONDAY), ("b", MONDAY)],
    )
    assert files_before < get_data_files(table)
    assert_rows(
        table.read(),
        [("a", MONDAY, 1), ("b", MONDAY, 9), (None, MONDAY, 2), ("a", TUESDAY, 3)],
    )


def test_upsert_ignores_older_versions_and_preserves_other_partitions(spark, table):
    untouched_files = {
        file for file in get_data_files(table) if str(TUESDAY) in file.parent.name
    }
    updates_df = spark.createDataFrame(
        [(None, MONDAY, 5), (None, MONDAY, 5), ("a", MONDAY, 0)], SCHEMA
    )
    for _ in range(2):
        table.upsert_newer(updates_df, ["client", "date"], ["value"])
        assert_rows(
            table.read(),
            [("a", MONDAY, 1), ("a", TUESDAY, 3), (None, MONDAY, 5), (None, MONDAY, 5)],
        )
    assert untouched_files and untouched_files < get_data_files(table)


@pytest.mark.parametrize(
    ("owner", "step", "finishes", "committed"),
    [
        (DataFrameWriter, "parquet", False, False),
        (DataFrameWriter, "parquet", True, False),
        (scratch, "move", False, False),
        (commits, "create_text", True, True),
    ],
    ids=[
        "before the rows",
        "after the rows",
        "with the commit drafted",
        "after the commit",
    ],
)
def test_replace_is_atomic_when_interrupted_at_any_step(
    table, monkeypatch, owner, step, finishes, committed
):
    original = getattr(owner, step)

    def interrupt(*args, **kwargs):
        if finishes:
            original(*args, **kwargs)
        raise KeyboardInterrupt

    replace_args = [("a", MONDAY, 7), ("b", TUESDAY, 8)], [
        ("a", MONDAY),
        ("b", TUESDAY),
    ]
    new_rows = [*replace_args[0], *INITIAL_ROWS[1:]]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, interrupt)
        replace(table, *replace_args)
    assert_rows(table.read(), new_rows if committed else INITIAL_ROWS)
    replace(table, *replace_args)
    assert_rows(table.read(), new_rows)
    assert list_commit_numbers(table.spark, table.path) == [1, 2]


def test_reads_are_snapshot_isolated_and_only_unreferenced_folders_are_superseded(
    spark, table
):
    snapshot_df, (old_monday_folder, _) = table.read(), table.current().folders()
    replace(table, [], [("a", MONDAY)])
    assert_rows(snapshot_df, INITIAL_ROWS)
    assert_rows(
        read_table(spark, table.path, commit=1).select(*table.schema.names),
        INITIAL_ROWS,
    )
    assert_rows(
        read_table(spark, table.path).select(*table.schema.names), INITIAL_ROWS[1:]
    )
    assert find_superseded_folders(spark, table.path) == [old_monday_folder]
    assert find_superseded_folders(spark, table.path, keep_commits=2) == []


def test_concurrent_write_conflict_aborts_merge(spark, table):
    def merge_with_concurrent_append(existing_df, new_df):
        table.append(spark.createDataFrame([("quick", MONDAY, 4)], SCHEMA))
        return existing_df.union(new_df)

    with pytest.raises(ConcurrentWriteError):
        table.merge(
            spark.createDataFrame([("slow", MONDAY, 5)], SCHEMA),
            merge_with_concurrent_append,
        )
    assert_rows(table.read(), [*INITIAL_ROWS, ("quick", MONDAY, 4)])


def test_compacts_partition_over_version_limit_and_supports_null_partition(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_VERSIONS", 2)
    appended_rows = [("b", MONDAY, 4), ("b", None, 5)]
    for _ in range(2):
        table.append(spark.createDataFrame(appended_rows, SCHEMA))
    assert [len(versions) for versions in table.current().versions.values()] == [
        1,
        1,
        2,
    ]
    replace(table, appended_rows[1:], [("b", None)])
    assert_rows(table.read(), [*INITIAL_ROWS, appended_rows[0], *appended_rows])


def test_migrates_plain_partitioned_parquet_table(spark, output):
    rows = [
        *((*row, None) for row in INITIAL_ROWS),
        (None, day("2021-01-01"), None, True),
    ]
    spark.createDataFrame(rows, f"{SCHEMA}, _placeholder boolean").write.parquet(
        output, partitionBy="date"
    )
    legacy_table = Table(spark, output, StructType.fromDDL(SCHEMA), "date")
    replace(legacy_table, [], [("a", MONDAY)])
    assert_rows(legacy_table.read(), INITIAL_ROWS[1:])


def test_multi_table_replace_routes_rows_to_their_target_tables(spark, table, tmp_path):
    targets = [
        table,
        *(
            Table(spark, f"{tmp_path}/{name}", table.schema, "date")
            for name in ("same", "new", "empty")
        ),
    ]
    targets[1].append(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    rows = [(0, "a", MONDAY, 7), (1, "a", MONDAY, 1), (2, "a", MONDAY, 9)]
    scope_df = spark.range(4).selectExpr(
        f"int(id) AS {TABLE_NUMBER}", "'a' AS client", f"DATE '{MONDAY}' AS date"
    )
    replace_in_tables(
        targets, spark.createDataFrame(rows, f"{TABLE_NUMBER} int, {SCHEMA}"), scope_df
    )
    for target, expected in zip(
        targets,
        [[("a", MONDAY, 7), *INITIAL_ROWS[1:]], INITIAL_ROWS, [("a", MONDAY, 9)], []],
    ):
        assert_rows(target.read(), expected)
    assert [target.current().number for target in targets] == [2, 1, 1, 1]


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope():
        inner_files = materialize(outer_df, "inner").inputFiles()
    assert inner_files and not any(scratch.exists(spark, file) for file in inner_files)
    assert outer_df.count() == 1


def test_save_snapshot_never_overwrites(spark, output):
    save_snapshot(spark.range(1), output)
    with pytest.raises(AnalysisException, match="already exists"):
        save_snapshot(spark.range(2), output)


def test_external_table_is_conformed_to_declared_schema(spark):
    # The password is a dummy test value.
    rows = [(7, "boots", "not-a-secret")]
    external_df = spark.createDataFrame(
        rows, "client_id int, keyword string, password string"
    )
    groups_df = Inputs(spark, "unused", {"keyword_groups": external_df})[
        "keyword_groups"
    ]
    assert groups_df.dtypes == [
        ("client_id", "bigint"),
        ("keyword", "string"),
        ("keywordgroup", "string"),
    ]
    assert_rows(groups_df, [(7, "boots", None)])


def test_restore_rolls_back_partitions_without_writing_data_and_is_reversible(
    spark, table
):
    wednesday = day("2021-02-03")
    initial_files = get_data_files(table)
    replace(
        table,
        [("a", MONDAY, 7), ("a", wednesday, 8)],
        [("a", MONDAY), ("a", TUESDAY), ("a", wednesday)],
    )
    assert (
        restore_commit(
            spark, table.path, 1, ["date=2021-02-02", "date=2021-02-03"]
        ).number
        == 3
    )
    assert_rows(table.read(), [("a", MONDAY, 7), *INITIAL_ROWS[1:]])
    assert_rows(
        read_table_changes(spark, table.path, 2).select("movement", "value"),
        [("left", 8), ("entered", 3)],
    )
    for _ in range(2):
        assert restore_commit(spark, table.path, 1).number == 4
    assert get_data_files(table) == initial_files
    assert not set(find_superseded_folders(spark, table.path)) & set(
        table.current().folders()
    )
    restore_commit(spark, table.path, 2)
    assert_rows(table.read(), [("a", MONDAY, 7), INITIAL_ROWS[1], ("a", wednesday, 8)])


def test_restore_of_expired_or_unknown_partitions_fails_without_committing(
    spark, table, monkeypatch
):
    replace(table, [("a", MONDAY, 7)], [("a", MONDAY)])
    with pytest.raises(ValueError, match="date=Monday"):
        restore_commit(spark, table.path, 1, ["date=Monday"])
    expired_folders = find_superseded_folders(spark, table.path)
    monkeypatch.setattr(
        commits, "exists", lambda _, folder: folder not in expired_folders
    )
    with pytest.raises(FileNotFoundError, match="expired"):
        restore_commit(spark, table.path, 1)
    assert list_commit_numbers(spark, table.path) == [1, 2]
