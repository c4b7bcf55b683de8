"""Test that streaming jobs converge to the batch result regardless of input order or failures."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gainsmith import cli
from gainsmith.operators.statements import union_statements
from gainsmith.plans.inputs import load_statements
from gainsmith.streaming.daily_sells import DailySellsJob
from gainsmith.streaming.feeds import read_input_stream
from gainsmith.streaming.gains import DatedGainsJob
from gainsmith.streaming.intake import FileIngestionJob
from gainsmith.streaming.revisions import RevisedYearTaxJob
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_arrow_table,
    make_revision,
    stated,
    make_trade,
    make_upload,
    write_data_folder,
)


def write_inbox_file(inbox, file_name, table_name, rows):
    inbox.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), inbox / f"{file_name}.parquet")


def run_micro_batch(job, inbox, file_name, rows):
    write_inbox_file(inbox, file_name, job.table, rows)
    stream_df = read_input_stream(job.folder.spark, str(inbox), job.table)
    job.start(stream_df, availableNow=True).awaitTermination()


@pytest.mark.parametrize(
    "job_type", [DailySellsJob, DatedGainsJob, RevisedYearTaxJob, FileIngestionJob]
)
def test_single_row_batch_reads_under_ten_percent_of_store(
    store, table, tmp_path, records_read, job_type
):
    accounts = range(-10_000, 10_000)
    executed_at = datetime(2024, 12, 31, 12)
    make_sell = lambda account: make_trade(
        "A", "sell", "2024-12-31", 1, 10, account, executed_at=executed_at
    )
    rows = {
        "tradebook": [*map(make_sell, accounts), make_sell(1)],
        "broker_files": [
            make_upload(file_id, "tradebook", "", account)
            for file_id, account in enumerate([*accounts, 1])
        ],
        "statement_revisions": [
            make_revision(1, "A", "2025-04-01"),
            make_revision(2, "A", "2025-04-02"),
        ],
    }[job_type.table]
    statement_df = table(
        "short_term_statement", [stated("A", 1, 5, 10, account) for account in accounts]
    )
    needs_statements = job_type in (DatedGainsJob, RevisedYearTaxJob)
    job = (
        job_type(store, union_statements(statement_df, statement_df.limit(0)))
        if needs_statements
        else job_type(store)
    )
    run_micro_batch(job, tmp_path / "inbox", "history", rows[:-1])
    read_count = records_read(
        lambda: run_micro_batch(job, tmp_path / "inbox", "one", rows[-1:])
    )
    assert 0 < read_count < len(accounts) / 10


def test_stored_gains_are_up_to_date_after_each_run(spark, tmp_path, store):
    data_dir = write_data_folder(
        tmp_path / "data", short_term_statement=[stated("A", 1, 90, 100)]
    )
    inbox = tmp_path / "inbox"
    command = [
        "stream",
        "dated-gains",
        f"--inbox={inbox}",
        f"--data={data_dir}",
        f"--output={store.path}",
    ]
    steps = [
        (make_trade("A", "buy", "2024-05-01", 1, 90), [(None, "unmatched")]),
        (make_trade("A", "sell", None, 1, 100), []),
        (make_trade("A", "sell", "2024-06-03", 1, 100), [("2024-06-03", "exact")]),
    ]
    for index, (row, expected) in enumerate(steps):
        write_inbox_file(inbox, index, "tradebook", [row])
        assert cli.main(command) == 0
        stored_df = DatedGainsJob(store, load_statements(spark, data_dir)).result()
        assert_same_rows(
            stored_df.selectExpr("string(trade_date)", "match_method"), expected
        )
