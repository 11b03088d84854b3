from datetime import date, timedelta

import pytest

from deadhead import cli
from deadhead.catalog import JOBS
from deadhead.functions.calendar import reporting_week_for_date
from tests.builders import ALTON, BEXLEY, leg, values, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_daily_report_defaults_to_current_reporting_week(spark, tmp_path, capsys):
    monday = reporting_week_for_date(date.today()) + timedelta(days=1)
    legs = [
        leg(number, "A", f"{monday} 0{number}:00", ALTON, BEXLEY, lgh_tractor="T9")
        for number in (1, 2)
    ]
    input_dir = write_tables(tmp_path / "in", legheader=legs)
    output_dir = tmp_path / "out"
    cli.main(
        [
            "daily_report",
            "--input",
            str(input_dir),
            "--output",
            str(output_dir),
            "--branches",
            "999",
        ],
        spark,
    )
    capsys.readouterr()
    cli.main(["published", "--output", str(output_dir), "--keep", "1"], spark)
    table_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert table_paths.keys() == {"summary", "detail"}
    assert values(
        spark.read.parquet(table_paths["summary"]), "order_number", "missing_order"
    ) == [(101, 102)]


def test_options_filter_scope_and_write_result(spark, tmp_path):
    legs = [
        leg(number, "AB"[number % 2], f"2024-02-06 0{number}:00", ALTON, BEXLEY)
        for number in range(1, 6)
    ]
    input_dir = write_tables(tmp_path / "in", legheader=legs)
    result_dir = tmp_path / "result"
    options = [
        "--as-of",
        "2024-02-07",
        "--only-drivers",
        "B",
        "--result",
        str(result_dir),
        "--result-format",
        "csv",
    ]
    cli.main(["gap_count", "--input", str(input_dir), *options], spark)
    assert [path.read_text() for path in result_dir.glob("gap_count/*.csv")] == [
        "gap_count\n2\n"
    ]
