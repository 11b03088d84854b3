"""Tests for parsing and loading export lines. The malformed lines below are synthetic."""

from datetime import datetime

from deadhead.plans import ingest
from deadhead.schemas import TABLES
from deadhead.sources.extract import parse_lines
from tests.builders import ALTON, BEXLEY, format_export_line, leg, values, write_tables


def line(number=1, **fields):
    return format_export_line(
        leg(number, "A", "2024-03-10 02:30", ALTON, BEXLEY, **fields)
    )


def make_line_rows(lines):
    return [(line_id, "night.txt", text) for line_id, text in enumerate(lines)]


def test_lines_are_classified_by_first_matching_rule(spark):
    cases = [
        (line(), "loaded", None),
        (
            line(lgh_miles="-2147483648", mov_number="0000000000000000000000007"),
            "loaded",
            None,
        ),
        (line(lgh_enddate="2024-02-29 23:59:59.999"), "loaded", None),
        ("lgh_number|whatever", "header", None),
        (None, "blank", None),
        ("", "blank", None),
        ("   ", "blank", None),
        ("\t", "field_count", None),
        ("lgh_number", "field_count", None),
        (line() + "|", "field_count", None),
        (line(lgh_number=None, lgh_miles="x"), "no_key", None),
        (line(lgh_number="9223372036854775808"), "bad_number", "lgh_number"),
        (line(lgh_miles="2147483648"), "bad_number", "lgh_miles"),
        (line(lgh_miles="x", mov_number="+5"), "bad_number", "mov_number"),
        (line(lgh_miles="1.0", lgh_enddate="never"), "bad_number", "lgh_miles"),
        *(
            (line(lgh_miles=text), "bad_number", "lgh_miles")
            for text in (" 5", "5\n", "-", "1e3", "٣")
        ),
        (line(lgh_updatedon="never", lgh_enddate="never"), "bad_time", "lgh_enddate"),
        *(
            (line(lgh_updatedon=text), "bad_time", "lgh_updatedon")
            for text in (
                "2023-02-29 00:00:00.000",
                "2024-01-01 24:00:00.000",
                "2024-01-01 23:59:60.000",
                "0000-01-01 00:00:00.000",
                "2024-01-01 00:00:00",
                "2024-01-01T00:00:00.000",
                "2024-01-01 00:00:00.000\r",
            )
        ),
    ]
    lines_df = spark.createDataFrame(
        make_line_rows(case[0] for case in cases), TABLES["leg_extract"]
    )
    parsed_rows = values(
        parse_lines(lines_df), "line_id", "raw_line", "verdict", "bad_column"
    )
    assert [row[1:] for row in parsed_rows] == cases


def test_load_keeps_latest_valid_record_and_is_idempotent(spark, tmp_path):
    older_ts = datetime(2024, 3, 11)
    newer_ts = datetime(2024, 3, 12)
    lines = [
        line(1, lgh_updatedon=newer_ts),
        line(1, lgh_updatedon=newer_ts, lgh_updatedby=" Last of two "),
        line(1, lgh_updatedon=older_ts),
        line(1),
        line(1, lgh_updatedon=datetime(2024, 3, 13), lgh_miles="x"),
    ]
    input_dir = write_tables(tmp_path / "in", leg_extract=make_line_rows(lines))
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        loaded_df = ingest.load_leg_extract(spark, input_dir, output_dir)
        expected = [(1, " Last of two ", datetime(2024, 3, 10, 2, 30))]
        assert (
            values(loaded_df, "line_id", "lgh_updatedby", "lgh_startdate") == expected
        )
        assert values(
            spark.read.parquet(f"{output_dir}/quarantine"), "line_id", "reason"
        ) == [(4, "bad_number")]


def test_upsert_ignores_stale_versions_across_batches(spark, tmp_path):
    def version_fields(day):
        return {"lgh_updatedon": day and datetime(2024, 3, day), "lgh_miles": day}

    def upsert(batch_name, *lines):
        existing_legs = [
            leg(n, "A", None, ALTON, BEXLEY, **version_fields(day))
            for n, day in ((1, 12), (2, None), (3, 12))
        ]
        input_dir = write_tables(
            tmp_path / batch_name,
            legheader=existing_legs,
            leg_extract=make_line_rows(lines),
        )
        merged_df = ingest.upsert_leg_extract(spark, input_dir, str(tmp_path / "out"))
        return values(merged_df, "lgh_number", "lgh_miles", "action")

    same_ts_line = line(1, lgh_updatedon=datetime(2024, 3, 12), lgh_miles=99)
    first_result = upsert(
        "first",
        same_ts_line,
        line(2, **version_fields(11)),
        line(3, **version_fields(15)),
        line(4, **version_fields(None)),
    )
    assert first_result == [
        (1, 12, "kept"),
        (2, 11, "updated"),
        (3, 15, "updated"),
        (4, None, "inserted"),
    ]
    second_result = upsert(
        "second",
        line(1, **version_fields(None)),
        line(3, **version_fields(14)),
        line(4, **version_fields(16)),
    )
    assert second_result == [*first_result[:3], (4, 16, "updated")]
