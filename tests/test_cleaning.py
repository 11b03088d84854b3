"""Tests for the cleaned leg table, its repair log and its quarantine output."""

from datetime import datetime

import pytest

from deadhead import DispatchTables
from deadhead.plans.cleaning import clean_leg_table
from deadhead.sources.files import PathOverlapError
from tests.builders import (
    ALTON,
    BEXLEY,
    LOOKUP_TABLES,
    leg,
    read_table,
    values,
    write_tables,
)

ALTEN = 4
LEGS = [
    leg(1, "A", "2024-01-15 08:00", ALTON, BEXLEY),
    leg(
        2,
        "a ",
        "2024-01-15 08:00",
        ALTEN,
        BEXLEY,
        lgh_outstatus="cmp",
        lgh_tractor="t1",
        ord_hdrnumber=101,
    ),
    # This driver ID ambiguously matches two profiles, and the city code is not in the city table.
    leg(
        3,
        "b",
        "1950-01-01 23:59",
        99,
        ALTON,
        lgh_renddate=datetime(1950, 1, 2),
        lgh_enddate=datetime(2049, 12, 31),
    ),
]


def test_cleaning_logs_repairs_quarantines_duplicates_and_is_idempotent(
    spark, tmp_path
):
    cities = [*LOOKUP_TABLES["city"], (ALTEN, "Alten", "GA", 33.0, -84.0)]
    drivers = [("A", "M1"), ("B", "M2"), ("B ", "M3")]
    input_dir = write_tables(
        tmp_path / "in", legheader=LEGS, city=cities, manpowerprofile=drivers
    )
    output_dir = tmp_path
    cleaned_df = clean_leg_table(spark, input_dir, str(output_dir))
    assert values(
        cleaned_df, "lgh_number", "lgh_driver1", "lgh_startcity", "repair_count"
    ) == [
        (1, "A", ALTON, 0),
        (3, "b", 99, 2),
    ]
    assert values(
        spark.read.parquet(str(output_dir / "quarantine")), "lgh_number", "kept_leg"
    ) == [(2, 1)]
    assert values(spark.read.parquet(str(output_dir / "repairs"))) == [
        (2, "lgh_driver1", "a ", "A"),
        (2, "lgh_outstatus", "cmp", "CMP"),
        (2, "lgh_startcity", "4", "1"),
        (2, "lgh_tractor", "t1", "T1"),
        (3, "lgh_enddate", "2049-12-31 00:00:00", None),
        (3, "lgh_startdate", "1950-01-01 23:59:00", None),
    ]
    recleaned_df = clean_leg_table(
        spark,
        DispatchTables.from_folder(spark, input_dir).replacing(legheader=cleaned_df),
    )
    assert values(recleaned_df) == [(*row[:-1], 0) for row in values(cleaned_df)]


def test_cleaning_never_overwrites_source(spark, tmp_path):
    with pytest.raises(PathOverlapError):
        clean_leg_table(spark, write_tables(tmp_path, legheader=LEGS), str(tmp_path))
    assert len(read_table(tmp_path, "legheader")) == len(LEGS)
