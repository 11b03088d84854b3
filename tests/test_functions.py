import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from deadhead.functions import calendar
from deadhead.functions.numbers import EARTH_RADIUS_MILES, great_circle_miles, is_finite
from deadhead.functions.text import format_city_label, loosely


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("as_of", "week_start"),
    [
        ("2024-01-14", "2024-01-07"),
        ("2024-01-15", "2024-01-07"),
        ("2024-01-16", "2024-01-07"),
        ("2024-01-17", "2024-01-14"),
        ("2024-01-18", "2024-01-14"),
        ("2024-01-19", "2024-01-14"),
        ("2024-01-20", "2024-01-14"),
        ("2024-01-02", "2023-12-24"),
        ("2024-01-03", "2023-12-31"),
        ("2024-02-29", "2024-02-25"),
    ],
)
def test_reporting_week_rolls_over_on_wednesday(as_of, week_start):
    assert calendar.reporting_week_for_date(
        date.fromisoformat(as_of)
    ) == date.fromisoformat(week_start)


def test_reporting_week_expression_matches_python_for_full_leap_year(spark):
    days_df = spark.range(366).select(
        F.date_add(F.lit(date(2024, 1, 1)), F.col("id").cast("int")).alias("day")
    )
    for day, week in days_df.select("day", calendar.week_reported("day")).collect():
        assert week == calendar.reporting_week_for_date(day)
        assert (day - week).days in calendar.RUN_DAYS


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Auckland"])
def test_timestamp_in_dst_gap_is_not_shifted(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps_df = spark.sql(
        "SELECT timestamp_ntz'2024-03-10 02:30:59.9' AS a, timestamp_ntz'2024-03-10 04:00' AS b"
    )
    formatted_time, day_key, truncated_hour, elapsed_hours = timestamps_df.select(
        calendar.format_report_time("a"),
        calendar.day_key("a"),
        calendar.truncate_to_hour("a"),
        calendar.hours_between(F.col("a"), F.col("b")),
    ).first()
    assert (formatted_time, day_key, truncated_hour) == (
        "03/10/2024 02:30",
        "2024.03.10",
        datetime(2024, 3, 10, 2),
    )
    assert elapsed_hours == pytest.approx(
        timedelta(hours=1, minutes=29, seconds=0.1) / timedelta(hours=1)
    )


def test_city_label_preserves_whitespace_and_propagates_null(spark):
    null_state = F.lit(None).cast("string")
    labels = evaluate(
        spark,
        format_city_label(F.lit("Alton "), F.lit("GA")),
        format_city_label(F.lit("Alton"), null_state),
    )
    assert labels == ("Alton , GA", None)


def test_text_normalization_preserves_accents_and_leading_spaces(spark):
    assert evaluate(spark, loosely(F.lit(" ALTÓN , GA  ")), loosely(F.lit("A\t"))) == (
        " altón , ga",
        "a\t",
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    numbers = (0.0, -1e308, math.nan, math.inf, -math.inf)
    assert evaluate(spark, *(is_finite(F.lit(number)) for number in numbers)) == (
        True,
        True,
        False,
        False,
        False,
    )


def test_great_circle_miles(spark):
    def make_point(latitude, longitude):
        return F.struct(
            F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude")
        )

    points = (
        make_point(10.0, 20.0),
        make_point(-80.0, 20.0),
        make_point(-10.0, -160.0),
    )
    miles = evaluate(spark, *(great_circle_miles(points[0], point) for point in points))
    assert miles == pytest.approx(
        [0, math.pi * EARTH_RADIUS_MILES / 2, math.pi * EARTH_RADIUS_MILES]
    )
