"""Test batch job outputs, idempotency and recovery from interruptions and failures."""

from datetime import timedelta
from pathlib import Path

import pytest

from gainsmith import cli
from gainsmith.jobs import publishing
from gainsmith.jobs.branch_exports import BranchExport
from gainsmith.jobs.cleaning import store_clean_trades
from gainsmith.jobs.gains_store import GainsStore
from gainsmith.jobs.statement_store import StatementStore
from gainsmith.operators.documents import build_document_parts, concat_document_parts
from gainsmith.operators.statements import (
    get_snapshot_as_of,
    apply_revisions,
    union_statements,
)
from gainsmith.plans.definitions import load_sql_definition
from gainsmith.plans.inputs import load_statements
from gainsmith.sources.folders import Folder
from gainsmith.sources.tables import InputPaths, InputTables, load, table_path
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_tuples,
    run_sql,
)
from tests.made_up import stated, make_trade, write_data_folder
from tests.one_investor import build_input_args, write_exports


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_publish_writes_gains_from_exports_and_archives_previous_run(
    spark, tmp_path, capsys
):
    command = [
        "publish",
        *build_input_args(write_exports(tmp_path)),
        "--format=text",
        f"--output={tmp_path}/out",
        "--single-file",
    ]
    assert cli.main(command) == 0
    (first_csv,) = tmp_path.glob("out/current/gains/*.csv")
    lines = first_csv.read_text().splitlines()
    assert (
        lines[0]
        == "Symbol,Quantity,Buy Value,Sell Value,Realized P&L,trade_date,date_group,type"
    )
    assert len(lines) == 13 and "36.36" in capsys.readouterr().out

    assert cli.main([*command, "--unchecked", "--policy=half-even"]) == 0
    (second_csv,) = tmp_path.glob("out/current/gains/*.csv")
    assert second_csv.read_text().startswith(
        "symbol,quantity,buy value,sell value,realized p&l,"
    )
    (archived_csv,) = tmp_path.glob("out/history/*/gains/*.csv")
    assert archived_csv.read_text().splitlines() == lines


def test_publish_stages_writes_every_stage_from_text_inputs(spark, tmp_path, store):
    publication = publishing.publish_stages(
        spark, InputPaths(*write_exports(tmp_path), delimited=True), store.path
    )
    assert {
        name: publication.preview(name).count() for name in publication.schemas
    } == {
        "buckets": 12,
        "symbol_totals": 9,
        "exact_matches": 4,
        "leftovers": 4,
        "fallback_dates": 4,
        "residuals": 9,
        "long_term_matches": 4,
        "dated_gains": 12,
    }


def test_buckets_and_totals_stay_sorted_across_multiple_files(
    spark, settings, sample_dir, store
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publication = publishing.publish_stages(
            spark, InputPaths.in_folder(sample_dir), store.path
        )
    for name, key_count in (("buckets", 3), ("symbol_totals", 2)):
        df = publication.table(name)
        keys = [row[:key_count] for row in df.collect()]
        assert len(df.inputFiles()) > 1 and keys == to_sorted_tuples(keys)


def test_statement_history_supports_point_in_time_snapshots(
    spark, awkward, awkward_dir, store
):
    original_statements = load_statements(spark, awkward_dir)
    revisions = load(spark, awkward_dir, "statement_revisions")
    timestamps = sorted({row["revised_at"] for row in awkward["statement_revisions"]})
    command = [
        "history",
        f"--data={awkward_dir}",
        f"--output={store.path}",
        f"--at={timestamps[0]}",
    ]
    assert cli.main(command) == 0
    history = publishing.Publication(store / "current").table(publishing.HISTORY_TABLE)
    for as_of in (timestamps[0] - timedelta(seconds=1), timestamps[0], timestamps[-1]):
        effective_revisions = revisions.filter(f"revised_at <= timestamp_ntz '{as_of}'")
        assert_same_rows(
            get_snapshot_as_of(history, as_of),
            apply_revisions(original_statements, effective_revisions),
        )


def test_accounts_failing_validation_are_withheld_and_excluded_from_reports(
    spark, awkward_dir, store
):
    publication = publishing.publish_gains(
        spark, InputPaths.in_folder(awkward_dir), store.path
    )
    assert assert_matches_sql(
        publication.table(publishing.WITHHELD_TABLE),
        load_sql_definition("conservation_differences"),
        awkward_dir,
    )
    valid_accounts_sql = f"SELECT account_id FROM ({load_sql_definition('conservation_check')}) WHERE passed"
    for report in (publishing.PERIOD_REPORT_TABLE, publishing.YEAR_REPORT_TABLE):
        expected_sql = f"FROM ({load_sql_definition(report)}) WHERE account_id IN ({valid_accounts_sql})"
        assert_matches_sql(publication.table(report), expected_sql, awkward_dir)


def test_failed_run_preserves_previous_output(spark, tmp_path, store, monkeypatch):
    inputs = InputPaths(*write_exports(tmp_path), delimited=True)
    current_path = publishing.publish_gains(spark, inputs, store.path).folder.path
    original_contents = read_folder_contents(current_path)

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(publishing, "write_csv", fail)
    with pytest.raises(OSError, match="disk full"):
        publishing.publish_gains(spark, inputs, store.path)
    assert read_folder_contents(current_path) == original_contents


def test_withheld_uploads_are_listed_with_their_reason(spark, awkward_dir, store):
    uploads_path = table_path(awkward_dir, "broker_files")
    assert (
        cli.main(
            ["publish-uploads", f"--files={uploads_path}", f"--output={store.path}"]
        )
        == cli.EXIT_ACCOUNTS_WITHHELD
    )
    _, statuses = run_sql(
        f"SELECT account_id, status FROM ({load_sql_definition('intake_statuses')})",
        awkward_dir,
    )
    expected = [
        (account, status) for account, status in statuses if status != "published"
    ]
    assert {status for _, status in expected} == {
        "incomplete",
        "unreadable",
        "failed_check",
    }
    assert_same_rows(spark.read.parquet(f"{store.path}/current/withheld"), expected)


def test_every_trade_is_clean_or_quarantined(spark, awkward, awkward_dir, store):
    clean_df, quarantined_df = store_clean_trades(
        load(spark, awkward_dir, "tradebook"), store.path
    )
    trade_ids = {(row["trade_id"],) for row in awkward["tradebook"]}
    assert_same_rows(
        clean_df.select("trade_id").union(quarantined_df.select("trade_id")), trade_ids
    )
    reasons = {
        "no_symbol",
        "bad_trade_type",
        "no_trade_date",
        "bad_quantity",
        "bad_price",
    }
    assert {row.reason for row in quarantined_df.collect()} == reasons


def test_interrupted_export_resumes_on_next_run(
    spark, awkward_dir, empty_dir, store, monkeypatch
):
    accounts = load(spark, awkward_dir, "accounts")
    export = BranchExport(store, branches_per_write=2)
    mark_complete = Folder.mark_complete

    def fail_on_fourth_folder(folder):
        if len(export.complete_folders()) == 3:
            raise OSError("lost")
        mark_complete(folder)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(Folder, "mark_complete", fail_on_fourth_folder)
        export.run(InputTables.load(spark, awkward_dir), accounts)
    completed_folders = [
        f"{store.path}/branches/folder={name}" for name in export.complete_folders()
    ]
    original_contents = [read_folder_contents(folder) for folder in completed_folders]
    assert (
        len(list(Path(store.path, "branches").iterdir())) == 4
        and export.summary().count() == 3
    )

    changed_inputs = InputTables.load(spark, empty_dir)
    assert BranchExport(store).run(changed_inputs, accounts) > 1
    assert BranchExport(store).run(changed_inputs, accounts) == 0
    assert [
        read_folder_contents(folder) for folder in completed_folders
    ] == original_contents
    assert_matches_sql(
        export.summary(), load_sql_definition("resume_branch_exports"), awkward_dir
    )


def test_late_arriving_batches_are_applied_exactly_once(spark, awkward_dir, store):
    trades = load(spark, awkward_dir, "tradebook")
    gains_store = GainsStore(store, load_statements(spark, awkward_dir))
    with pytest.raises(RuntimeError, match="not been opened"):
        gains_store.add_trades("early", trades)
    gains_store.open(trades.filter("received_at < '2025-04-01'"))
    batch_filters = {
        "april": "month(received_at) = 4",
        "later": "month(received_at) <> 4",
    }
    for name in ("later", "april", "later"):
        gains_store.add_trades(
            name,
            trades.filter(f"received_at >= '2025-04-01' AND {batch_filters[name]}"),
        )
    assert_matches_sql(
        gains_store.gains(),
        load_sql_definition("refresh_gains_late_trades"),
        awkward_dir,
    )


def test_out_of_order_batch_retry_does_not_restore_stale_totals(
    books, table, store, monkeypatch
):
    inputs = books([], [stated("A", 2, 150, 200)])
    gains_store = GainsStore(
        store, union_statements(inputs.short_term, inputs.long_term)
    )
    gains_store.open()
    first_batch, second_batch = (
        table("tradebook", [make_trade("A", "sell", day, 1, 100)])
        for day in ("2024-05-01", "2024-06-03")
    )

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(GainsStore, "redate", fail)
        gains_store.add_trades("first", first_batch)
    gains_store.add_trades("second", second_batch)
    gains_store.add_trades("first", first_batch)
    stored_df = gains_store.gains().selectExpr("string(trade_date)", "match_method")
    assert_same_rows(stored_df, [("2024-06-03", "exact")])


def test_merge_handles_overlapping_and_out_of_order_revisions(
    spark, awkward, awkward_dir, store
):
    revisions = load(spark, awkward_dir, "statement_revisions")
    statement_store = StatementStore(store)
    statement_store.open(load_statements(spark, awkward_dir))
    for name, day_filter in (("new", "> 1"), ("old", "< 3"), ("new", "> 1")):
        statement_store.merge(name, revisions.filter(f"day(revised_at) {day_filter}"))
    assert_matches_sql(
        statement_store.statements(),
        load_sql_definition("merge_statement_revisions"),
        awkward_dir,
    )
    invalid_ids = {
        (row["revision_id"],)
        for row in awkward["statement_revisions"]
        if row["symbol"] is None
        or row["term"] == "Short_term"
        or row["change_kind"] == "hold"
    }
    assert_same_rows(statement_store.quarantine().select("revision_id"), invalid_ids)


def test_document_parts_have_bounded_size(spark, awkward_dir):
    gains, _ = publishing.validate_gains(InputTables.load(spark, awkward_dir))
    parts = build_document_parts(gains, lines_per_part=2)
    assert max(part.row_count for part in parts.collect()) < 4
    assert_matches_sql(
        concat_document_parts(parts),
        load_sql_definition("render_account_files"),
        awkward_dir,
    )


def test_cli_lists_and_runs_queries(spark, awkward_dir, store, capsys):
    assert cli.main(["list"]) == 0
    assert "tax_by_period: Profit, loss and tax" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "symbol_totals",
                f"--data={awkward_dir}",
                f"--output={store.path}",
            ]
        )
        == 0
    )
    stored_df = spark.read.parquet(f"{store.path}/current/symbol_totals")
    assert_matches_sql(stored_df, load_sql_definition("symbol_totals"), awkward_dir)


def test_unparseable_value_fails_job_and_is_reported(spark, tmp_path, capsys):
    paths = write_exports(tmp_path)
    # Deliberately corrupt one date.
    Path(paths[0]).write_text(
        Path(paths[0]).read_text().replace("2024-05-10", "10.05.2024")
    )
    command = [
        "publish",
        *build_input_args(paths),
        "--format=text",
        f"--output={tmp_path}/out",
    ]
    assert cli.main(command) == cli.EXIT_FAILURE
    assert "trade_date is not date: 10.05.2024" in capsys.readouterr().err
    assert not (tmp_path / "out" / "current").exists()


@pytest.mark.parametrize(
    ("command", "table", "shown"),
    [
        ("merge-trades", "tradebook", "|exact "),
        ("merge-revisions", "statement_revisions", "75.5"),
    ],
)
def test_cli_merges_incremental_batches(
    spark, awkward, awkward_dir, tmp_path, store, capsys, command, table, shown
):
    data_dir = write_data_folder(
        tmp_path / "data", short_term_statement=awkward["short_term_statement"]
    )
    path_args = [f"--data={data_dir}", f"--delivery={table_path(awkward_dir, table)}"]
    assert (
        cli.main([command, *path_args, "--name=april", f"--output={store.path}"]) == 0
    )
    assert shown in capsys.readouterr().out
