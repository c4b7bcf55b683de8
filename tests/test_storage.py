"""Test schema validation, releases, keyed tables and temporary storage."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gainsmith.sources.csv_files import read_csv, read_delimited, write_csv
from gainsmith.sources.folders import Folder
from gainsmith.sources.release import get_current_release, new_release
from gainsmith.sources.tables import (
    SchemaError,
    conform_to_schema,
    validate_table_schemas,
)
from gainsmith.workspace import (
    generate_unique_path,
    materialize,
    scratch_folder,
    get_shared_folder,
)
from tests.comparing import assert_same_rows
from tests.one_investor import write_exports

PAIR_SCHEMA = {"name": "string", "number": "int"}


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "name string, number int").coalesce(1)


def test_csv_round_trip_preserves_strings(spark, store):
    texts = [
        None,
        "",
        " ",
        " a\t",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "x\r\ny",
        "\r",
        "#",
        "null",
        "\ufeffé",
    ]
    df = pairs(spark, *((text, index) for index, text in enumerate(texts)))
    write_csv(df, store.path)
    assert_same_rows(read_csv(spark, store.path, PAIR_SCHEMA), df)


def test_reads_exports_with_inferred_types(spark, tmp_path):
    tradebook_path, *_ = write_exports(tmp_path)
    dtypes = dict(read_delimited(spark, tradebook_path, infer_types=True).dtypes)
    assert (dtypes["Trade_Date"], dtypes["quantity"], dtypes["price"]) == (
        "date",
        "int",
        "double",
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("'a' AS name", "number is missing"),
        ("'a' AS name, 1 AS number, 2 AS NUMBER", "number is repeated"),
        ("'a' AS name, true AS number", "number is boolean, not int"),
    ],
)
def test_rejects_missing_duplicate_or_mistyped_columns(spark, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        conform_to_schema(spark.sql(f"SELECT {columns}"), PAIR_SCHEMA, "pairs")


def test_casts_valid_strings_and_raises_on_invalid_ones(spark, settings):
    assert_same_rows(
        conform_to_schema(
            spark.sql("SELECT '7' AS Number, NULL AS NAME"), PAIR_SCHEMA, "pairs"
        ),
        [(None, 7)],
    )
    with (
        settings({"spark.sql.ansi.enabled": "false"}),
        pytest.raises(PySparkException, match="not int: x"),
    ):
        conform_to_schema(
            spark.sql("SELECT 'x' AS number, 'a' AS name"), PAIR_SCHEMA, "pairs"
        ).collect()


@pytest.mark.parametrize(
    ("kind", "damaged", "sound", "value"),
    [
        ("date", "2024", "2024-07-01", date(2024, 7, 1)),
        ("date", "2024-07-2", " 2024-07-23 ", date(2024, 7, 23)),
        ("date", "2024-07-01 junk", "2024-07-01 09:15:00", date(2024, 7, 1)),
        ("decimal(18,4)", "0.00004", "-7.125000", Decimal("-7.125")),
    ],
)
def test_malformed_value_raises_error_with_column_and_value(
    spark, kind, damaged, sound, value
):
    parse = lambda text: conform_to_schema(
        spark.sql(f"SELECT '{text}' AS x"), {"x": kind}, "export"
    ).collect()
    assert parse(sound) == [(value,)]
    with pytest.raises(PySparkException, match=f"export.x is not .*: {damaged}"):
        parse(damaged)


def test_validates_table_schemas_in_data_folder(spark, awkward_dir, tmp_path):
    validate_table_schemas(spark, awkward_dir)
    spark.sql("SELECT 'A' AS symbol, 1 AS sector").write.parquet(
        f"{tmp_path}/instruments.parquet"
    )
    with pytest.raises(
        SchemaError, match="instruments lacks `asset_class` string, `sector` string"
    ):
        validate_table_schemas(spark, str(tmp_path))


def test_failed_publish_rolls_back_to_previous_release(spark, store, monkeypatch):
    with new_release(spark, store.path) as draft:
        (draft / "first").create()
    original_move_to = Folder.move_to

    def fail_on_draft_move(folder, target):
        if "_drafts" in folder.path:
            raise OSError("no room")
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_draft_move)
    with pytest.raises(OSError, match="no room"), new_release(
        spark, store.path
    ) as draft:
        (draft / "second").create()
    assert Path(store.path, "current", "first").exists()


def test_latest_release_survives_crash_between_renames(spark, store, monkeypatch):
    def publish_release(name):
        with new_release(spark, store.path) as draft:
            (draft / name).create()

    def crash_on_move_to_current(folder, target):
        if target.path.endswith("current"):
            raise KeyboardInterrupt
        original_move_to(folder, target)

    publish_release("first")
    publish_release("second")
    original_move_to = Folder.move_to
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", crash_on_move_to_current)
        publish_release("killed")
    assert not (store / "current").exists()
    assert (get_current_release(spark, store.path) / "second").exists()
    publish_release("third")
    assert Path(store.path, "current", "third").exists()


def test_temporary_paths_are_under_checkpoint_dir(spark):
    assert generate_unique_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_removes_only_tables_created_in_its_context(spark):
    outer_df = materialize(spark.range(3))
    with scratch_folder(spark) as scratch:
        assert all(scratch.path in path for path in materialize(outer_df).inputFiles())
    assert not scratch.exists() and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
