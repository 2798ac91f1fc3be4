"""Test published tables, catalog registration, batch and keyed tables, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from hireledger.errors import SchemaMismatchError
from hireledger.jobs.analyst import save_result
from hireledger.jobs.queries import published_schema_check
from hireledger.operators.rows import create_literal_df
from hireledger.quality.published_checks import check_schemas, build_schema_report
from hireledger.session import configured, run_concurrently
from hireledger.sources.feeds import BIGINT, RENTALS, TEXT, build_schema
from hireledger.storage.batches import BatchTable
from hireledger.storage.catalog import (
    register,
    read_registered_table,
    register_existing_tables,
    table_name,
)
from hireledger.storage.files import StoragePath, move_all
from hireledger.storage.keyed import KeyedTable
from hireledger.storage.published import VEHICLE_TYPE_PERFORMANCE as TYPES
from hireledger.storage.scratch import scratch_scope, shared_root, stage, stage_result
from hireledger.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.small_business import snapshot_files

FIRST, SECOND = "2024-01-01", "2024-01-02"
REVENUE_TABLE = "total_revenue_by_vehicle_type"
EDGE_CASE_VEHICLE_TYPES = [
    "007",
    "van/cargo",
    "a=b",
    "50%25",
    "suv",
    "SUV",
    "suv ",
    " ",
    "it's",
    "a:b*",
    "sédan",
    "..",
    None,
]
KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=BIGINT)


def make_metrics_df(spark, *vehicle_types):
    return create_literal_df(
        spark, [(name, None, 1.0, 1, 1.0, 1.0) for name in vehicle_types], TYPES.schema
    )


def publish_table(warehouse, df, run_date):
    warehouse.publish(TYPES, df, run_date)
    register(warehouse, TYPES, run_date)


def pairs(spark, *rows):
    return create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


def test_edge_case_partition_values_round_trip(spark, warehouse):
    vehicle_types = EDGE_CASE_VEHICLE_TYPES
    publish_table(warehouse, make_metrics_df(spark, *vehicle_types), FIRST)
    for df in (
        warehouse.published(TYPES, FIRST),
        warehouse.history(TYPES),
        read_registered_table(warehouse, TYPES),
    ):
        assert_same_rows(
            df.select("vehicle_type", "execution_date"),
            [(name, FIRST) for name in vehicle_types],
        )


def test_rerun_drops_only_its_own_stale_partitions(spark, warehouse):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for run_date, vehicle_types in (
            (FIRST, ["suv", None]),
            (SECOND, ["suv", "a/b", None]),
            (SECOND, ["van"]),
        ):
            publish_table(warehouse, make_metrics_df(spark, *vehicle_types), run_date)
    registered_df = read_registered_table(warehouse, TYPES).select(
        "execution_date", "vehicle_type"
    )
    assert_same_rows(registered_df, [(FIRST, "suv"), (FIRST, None), (SECOND, "van")])
    assert spark.sql(f"SHOW PARTITIONS {table_name(warehouse, TYPES)}").count() == 3
    assert (
        len(list(Path(warehouse.date_path(TYPES, SECOND)).glob("vehicle_type=*"))) == 1
    )


def test_daily_update_registers_edge_case_partitions_for_run_date_only(
    spark, warehouse
):
    publish_table(warehouse, make_metrics_df(spark, "suv"), FIRST)
    warehouse.publish(TYPES, make_metrics_df(spark, "never registered"), "2023-12-31")
    for vehicle_types in (EDGE_CASE_VEHICLE_TYPES, ["van"]):
        publish_table(warehouse, make_metrics_df(spark, *vehicle_types), SECOND)
        registered_df = read_registered_table(warehouse, TYPES).select(
            "execution_date", "vehicle_type"
        )
        assert_same_rows(
            registered_df, [(FIRST, "suv"), *((SECOND, name) for name in vehicle_types)]
        )
    assert spark.sql(f"SHOW PARTITIONS {table_name(warehouse, TYPES)}").count() == 2
    assert (
        register_existing_tables(warehouse) == [TYPES]
        and read_registered_table(warehouse, TYPES).count() == 3
    )


@pytest.mark.parametrize(
    "folder", ["kept", "result", "dead_letter/job/rental_transactions/run"]
)
def test_failed_overwrite_preserves_existing_output(spark, warehouse, folder):
    def write(rental_id):
        df = spark.range(1).select(
            rental_id.alias("rental_id"), *map(F.lit("1").alias, RENTALS.columns[1:])
        )
        if folder == "kept":
            return warehouse.save(folder, df)
        if folder == "result":
            return save_result(df, warehouse.root)
        warehouse.quarantine("job", RENTALS, "run", df)
        return warehouse.dead_letters("job", RENTALS)

    def read_files(path):
        return {file.name: file.read_bytes() for file in path.iterdir()}

    write(F.lit("first"))
    original_files = read_files(Path(warehouse.path(folder)))
    with pytest.raises(Exception, match="the disk is full"):
        write(F.raise_error("the disk is full").cast("string"))
    assert read_files(Path(warehouse.path(folder))) == original_files

    assert [row.rental_id for row in write(F.lit("second")).collect()] == ["second"]
    assert list(
        map(read_files, Path(warehouse.path("superseded")).glob(f"{folder}-*"))
    ) == [original_files]
    assert not any(Path(warehouse.path("drafts")).iterdir())


def test_cached_table_can_be_overwritten_from_itself(spark, warehouse):
    cached_df = warehouse.save("kept", pairs(spark, ("a", 1))).cache()
    assert to_sorted_rows(cached_df) == [("a", 1)]
    assert to_sorted_rows(
        warehouse.save("kept", cached_df.withColumn("value", F.col("value") + 1))
    ) == [("a", 2)]
    cached_df.unpersist()


def test_schema_evolution_allows_new_columns(spark, warehouse):
    publish_table(warehouse, make_metrics_df(spark, "suv").drop(REVENUE_TABLE), FIRST)
    first_run_files = snapshot_files(warehouse.root, FIRST)
    with pytest.raises(SchemaMismatchError, match=REVENUE_TABLE):
        check_schemas(warehouse, [TYPES])

    publish_table(warehouse, make_metrics_df(spark, "suv"), SECOND)
    check_schemas(warehouse, [TYPES])
    assert_same_rows(
        read_registered_table(warehouse, TYPES).select("execution_date", REVENUE_TABLE),
        [(FIRST, None), (SECOND, 1.0)],
    )
    assert snapshot_files(warehouse.root, FIRST) == first_run_files


def test_schema_evolution_rejects_dropped_columns_and_type_changes(spark, warehouse):
    df = make_metrics_df(spark, "suv")
    publish_table(warehouse, df, FIRST)
    for incompatible_df in (
        df.drop(REVENUE_TABLE),
        df.withColumn(REVENUE_TABLE, F.lit("much")),
    ):
        with pytest.raises(SchemaMismatchError, match=REVENUE_TABLE):
            publish_table(warehouse, incompatible_df, SECOND)
    assert read_registered_table(warehouse, TYPES, SECOND).isEmpty()


def test_schema_report_flags_extra_columns_and_type_mismatches(spark, warehouse):
    publish_table(
        warehouse,
        make_metrics_df(spark, "suv").withColumns(
            {REVENUE_TABLE: F.lit(1), "note": F.lit("")}
        ),
        FIRST,
    )
    mismatches_df = (
        build_schema_report(warehouse, [TYPES])
        .filter("NOT ok")
        .select("column_name", "data_type")
    )
    assert_same_rows(mismatches_df, [(REVENUE_TABLE, "int"), ("note", "string")])


def test_published_tables_match_declared_schemas(spark, awkward_dir):
    report = to_sorted_rows(published_schema_check(spark, awkward_dir))
    assert len(report) == 47 and all(row[-1] for row in report)
    assert ("top_users_by_spending", "date", "date", True, True) in report


def test_corrupt_file_fails_registration(spark, warehouse):
    warehouse.publish(TYPES, make_metrics_df(spark, "suv"), FIRST)
    # Simulate a corrupt file: plain text with a .parquet extension.
    Path(
        warehouse.date_path(TYPES, FIRST), "vehicle_type=suv", "torn.parquet"
    ).write_text("not a table")
    with pytest.raises(Py4JJavaError, match="torn.parquet"):
        register(warehouse, TYPES, FIRST)


def test_two_warehouse_roots_cannot_share_a_database(spark, warehouse, tmp_path):
    publish_table(warehouse, make_metrics_df(spark, "suv"), FIRST)
    with pytest.raises(ValueError, match="another database"):
        publish_table(
            Warehouse(spark, str(tmp_path / "other"), warehouse.database),
            make_metrics_df(spark, "van"),
            FIRST,
        )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    table.append("one", pairs(spark, ("a", 1)))
    pairs(spark, ("left by a stopped writer", 0)).write.parquet(table.folder("two"))

    reopened_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert to_sorted_rows(reopened_table.read()) == [("a", 1)]
    reopened_table.append("one", pairs(spark, ("again", 1)))
    reopened_table.append("two", pairs(spark, ("b", 2)))
    assert to_sorted_rows(reopened_table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError):
        reopened_table.append("../elsewhere", pairs(spark))


def test_compaction_limits_number_of_batch_directories_read(spark, tmp_path):
    for batch_id in [*range(7), 0]:
        table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_live=3)
        table.append(f"batch-{batch_id}", pairs(spark, ("a", batch_id)))
    assert to_sorted_rows(table.read()) == [("a", batch_id) for batch_id in range(7)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    expected = {"a": 1, "b": 1, None: 1}
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).initialize(
        pairs(spark, *expected.items())
    )
    batches = [
        {"a": 2, "": 2},
        {None: 3, "b": 0},
        {"c": 4, "never": 0},
        {"b": 5, None: 0},
    ]
    for batch_id, changes in enumerate(batches):
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=3
        )
        table.initialize(pairs(spark, ("too late", 9)))
        table.upsert(
            f"change-{batch_id}",
            pairs(spark, *changes.items()),
            removed=F.col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read(), list(expected.items()))

    assert table.batches == [f"change-{batch_id}" for batch_id in range(4)]
    assert len(table.superseded_folders()) == 4
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in table.read().inputFiles()
    )
    assert to_sorted_rows(
        table.read(among=pairs(spark, ("b", 0), (None, 0)).select("key"))
    ) == [("b", 5)]


def test_out_of_order_upserts_keep_highest_version_across_snapshots(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["key"],
            version=["value"],
            max_changes=2,
        )

    expected = {"a": None, "b": None, "untouched": None}
    open_table().initialize(pairs(spark, *expected.items()))
    for batch_id, changes in enumerate(
        [{"a": 5, None: 3}, {"a": 4, "b": 1}, {"a": 2, "b": 7, None: 1, "c": 1}]
    ):
        open_table().upsert(f"change-{batch_id}", pairs(spark, *changes.items()))
        expected |= {
            key: max(value, expected.get(key) or 0) for key, value in changes.items()
        }
        assert_same_rows(open_table().read(), list(expected.items()))
    assert open_table().superseded_folders()


def test_bucketed_table_handles_snapshots_and_shuffle_partition_changes(
    spark, tmp_path, as_if_huge
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path / "it's 100%"),
            KEY_VALUE_SCHEMA,
            ["key"],
            max_changes=2,
            bucketed=True,
        )

    expected = {str(key): 1 for key in range(40)}
    open_table().initialize(pairs(spark, *expected.items()))
    for num_partitions in (3, 5, 16):
        changes = {
            str(key): key % num_partitions for key in range(0, 50, num_partitions - 1)
        }
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            stored_df = (
                open_table()
                .with_stored(pairs(spark, *changes.items()))
                .select("key", "stored.value")
            )
            assert_same_rows(stored_df, [(key, expected.get(key)) for key in changes])
            open_table().upsert(
                f"change-{num_partitions}",
                pairs(spark, *changes.items()),
                removed=F.col("value") == 0,
            )
            expected = {
                key: value for key, value in (expected | changes).items() if value
            }
            assert_same_rows(open_table().read(), list(expected.items()))
    assert open_table().superseded_folders() and not spark.catalog.listTables("default")


def test_small_batches_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=True)
    table.initialize(
        spark.range(50_000).select(
            F.col("id").cast("string").alias("key"), F.lit(1).alias("value")
        )
    )
    base_files = set(table.read().inputFiles())
    for batch_id in range(33):
        table.upsert(
            f"tiny-{batch_id}",
            pairs(spark, (str(batch_id), batch_id % 3)),
            removed=F.col("value") == 0,
        )
    assert len(table.superseded_folders()) == 32 and base_files < set(
        table.read().inputFiles()
    )
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 50_000 + 33 + 32
    )
    assert to_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 50_000 - 22),
        (2, 11),
    ]


def test_move_all_rolls_back_on_failure(spark, tmp_path):
    (tmp_path / "live").mkdir()
    (tmp_path / "taken").mkdir()
    with pytest.raises(OSError, match="cannot move"):
        move_all(
            spark,
            [
                (f"{tmp_path}/live", f"{tmp_path}/old"),
                (f"{tmp_path}/old", f"{tmp_path}/taken"),
            ],
        )
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["live", "taken"]


def test_scratch_scope_cleans_up_only_data_staged_by_its_threads(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
    assert unscoped_df.count() == 3 and not any(
        StoragePath(spark, file).exists() for file in scoped_df.inputFiles()
    )


def test_stage_result_keeps_result_and_deletes_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "hireledger.storage.scratch.shared_root", lambda spark: str(tmp_path)
    )
    result_df = stage_result(lambda: stage(spark.range(5)).filter("id > 1"))
    assert result_df.count() == 3 and len(list(tmp_path.iterdir())) == 1


def test_bucketed_snapshot_overwrites_uncommitted_snapshot(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "create_marker", lambda path: None)
        KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=True
        ).initialize(pairs(spark, ("lost", 1)))
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=True)
    table.initialize(pairs(spark, ("a", 1)))
    assert to_sorted_rows(table.read()) == [("a", 1)]


@pytest.mark.parametrize(("bucketed", "shuffles"), [(False, 2), (True, 1)])
def test_bucketed_table_lookup_shuffles_only_lookup_keys(
    spark, tmp_path, as_if_huge, capsys, bucketed, shuffles
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=bucketed
    )
    table.initialize(pairs(spark, ("a", 1), ("b", 2)))
    table.read(among=pairs(spark, ("b", 0)).select("key")).explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles


@pytest.mark.parametrize("name", ["", ".", "..", "../beside", "/", "a/b", "_hidden"])
def test_writes_reject_unsafe_directory_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="cannot name a folder"):
        warehouse.save(name, pairs(spark))
    with pytest.raises(ValueError, match="cannot name a folder"):
        warehouse.quarantine(
            "job", RENTALS, name, create_literal_df(spark, [], RENTALS.schema)
        )


def test_stage_writes_under_shared_root(spark):
    staged_df = stage(spark.range(5))
    assert staged_df.count() == 5
    assert all(
        shared_root(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
