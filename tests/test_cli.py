"""Tests for the command-line interface. The secret is a dummy value."""

import pytest

from syncline.cli import build_parser, main
from syncline.plans.sync.preview import sync_plan
from syncline.settings import SECRET_VARIABLE
from syncline.sources.schemas import ACCOUNTS
from syncline.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    write_landing_tables,
    make_request_body,
    collect_sorted_rows,
    read_output_table,
)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["sync_cycle"], "--link-base"),
        (["sync_cycle", "--link-base", ""], "settings incomplete: link_base"),
        (["request_log_replay"], SECRET_VARIABLE),
        (["link_base_migration"], "--new-base"),
        (["clear_notes"], "must be confirmed"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_rejects_missing_settings(
    odd_dir, tmp_path, monkeypatch, capsys, arguments, complaint
):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        main([*arguments, "--input", odd_dir, "--output", str(tmp_path / "untouched")])
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "untouched").exists()


def test_writes_report_to_table_named_after_job(spark, odd_dir, output_dir):
    main(["sync_plan", "--input", odd_dir, "--output", output_dir])
    assert_matches_sql(
        sync_plan, read_output_table(spark, output_dir, "sync_plan"), odd_dir
    )


def test_passes_options_and_secret_to_job(spark, input_dir, output_dir, monkeypatch):
    monkeypatch.setenv(SECRET_VARIABLE, "hush")
    request_log = [
        (
            f"r{second}",
            second,
            timestamp_at(second),
            make_request_body("create", secret="hush", content=str(second)),
        )
        for second in (1, 2)
    ]
    write_landing_tables(input_dir, raw_requests=request_log)
    main(
        [
            "documents_as_of",
            "--input",
            input_dir,
            "--output",
            output_dir,
            "--restore-time",
            "2025-03-06T00:00:02",
        ]
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "restored_docs"), "content"
    ) == [("1",)]


def test_service_defaults_to_one_minute_interval_and_can_run_once(
    spark, odd_dir, output_dir
):
    arguments = [
        "sync_service_stream",
        "--input",
        odd_dir,
        "--output",
        output_dir,
        "--link-base",
        "https://own.example",
    ]
    defaults = build_parser().parse_args(arguments)
    assert (defaults.interval_s, defaults.once) == (60, False)
    main([*arguments, "--once"])
    assert any(
        note and note.startswith("https://own.example/")
        for (note,) in collect_sorted_rows(
            read_table(spark, output_dir, ACCOUNTS), "note"
        )
    )
