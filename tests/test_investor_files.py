"""Test per-investor CSV output built from broker exports or an uploads table."""

from pathlib import Path

from gainsmith import cli
from tests.made_up import make_upload, write_data_folder
from tests.one_investor import build_input_args, write_exports

HEADER = (
    "Symbol,Quantity,Buy Value,Sell Value,Realized P&L,trade_date,date_group,type\n"
)


def test_investor_command_writes_output_file_unless_validation_fails(
    spark, tmp_path, capsys
):
    paths = write_exports(tmp_path)
    output_path = tmp_path / "my tax" / "gains.csv"
    command = [
        "investor",
        *build_input_args(paths),
        "--format=text",
        f"--output={output_path}",
    ]
    output_path.parent.mkdir()
    output_path.write_text("earlier")
    assert cli.main([*command, "--preview"]) == 0
    csv_text = output_path.read_text()
    stdout = capsys.readouterr().out
    assert csv_text.startswith(HEADER) and len(csv_text.splitlines()) == 13
    assert (
        "EDGE,1.0,650.0,500.0,-150.0,2024-07-23,After 2024-07-23,short_term\n"
        in csv_text
    )
    assert all(title in stdout for title in ("tradebook", "short_term", "long_term"))
    assert "ONLY" in stdout and "account_id" not in stdout
    assert [path.read_text() for path in output_path.parent.glob(".gains.csv.*")] == [
        "earlier"
    ]

    # A sale of the same value in the other period makes one statement row match twice.
    with open(paths[0], "a") as tradebook:
        tradebook.write("\n2024-05-01,EDGE,X1,sell,500,1")
    assert (
        cli.main(command) == cli.EXIT_ACCOUNTS_WITHHELD
        and output_path.read_text() == csv_text
    )


def test_writes_files_only_for_published_accounts_and_overwrites_on_rerun(
    spark, tmp_path
):
    texts = [Path(path).read_text() for path in write_exports(tmp_path)]
    texts_by_account = {
        7: texts,
        -8: [text.splitlines()[0] for text in texts],
        9: texts[:2],
    }
    files = [
        make_upload(10 * account + index, kind, text, account)
        for account, account_texts in texts_by_account.items()
        for index, (kind, text) in enumerate(
            zip(("tradebook", "short_term", "long_term"), account_texts)
        )
    ]

    def publish(name, files):
        uploads_path = f"{write_data_folder(tmp_path / name, broker_files=files)}/broker_files.parquet"
        exit_code = cli.main(
            ["investor-files", f"--files={uploads_path}", f"--output={tmp_path}/out"]
        )
        paths = tmp_path.glob("out/current/files/*")
        return exit_code, {path.name: path.read_text() for path in paths}

    exit_code, output_files = publish("all", files)
    assert (exit_code, output_files.keys()) == (
        cli.EXIT_ACCOUNTS_WITHHELD,
        {"7.csv", "-8.csv"},
    )
    assert (
        output_files["-8.csv"] == HEADER
        and len(output_files["7.csv"].splitlines()) == 13
    )
    assert publish("fewer", files[:3]) == (0, {"7.csv": output_files["7.csv"]})
