"""Tests for atomic publishing of multiple tables."""

from itertools import count
from pathlib import Path

import pytest

from deadhead import Edition
from deadhead.sources.editions import CommitConflictError
from tests.builders import WEEKS, get_rewritten_weeks, values


def amounts(spark, *rows):
    values_sql = ", ".join(f"(DATE '{week}', {amount})" for week, amount in rows)
    return spark.sql(f"VALUES {values_sql} AS amounts (week_start, amount)")


def test_conflicting_commit_fails_and_removes_staged_files(spark, tmp_path):
    base_edition = Edition.open(spark, tmp_path)
    with pytest.raises(CommitConflictError), base_edition.revise() as slow_writer:
        slow_writer.write("numbers", spark.range(1))
        with base_edition.revise() as fast_writer:
            fast_writer.write("numbers", spark.range(2))
    assert Edition.open(spark, tmp_path).read("numbers").count() == 2
    assert [path.name for path in tmp_path.glob("run-*")] == [fast_writer.edition.run]


def test_unchanged_partitions_and_metadata_are_retained_and_previous_editions_stay_readable(
    spark, tmp_path
):
    output_dir, (week1, week2, week3) = tmp_path / "an output", WEEKS
    with Edition.open(spark, output_dir).revise() as staged:
        staged.write_weeks(
            "amounts", amounts(spark, (week1, 1), (week2, 2), (week3, 3))
        )
        staged.note(kept="yes", step=1)
    with Edition.open(spark, output_dir).revise() as staged:
        staged.write_weeks("amounts", amounts(spark, (week2, 20)), [week2, week3])
    with Edition.open(spark, output_dir).revise() as staged:
        staged.update_weeks(
            "amounts", amounts(spark, (week1, 1), (week2, 20), (week2, 20)), WEEKS
        )
        staged.note(step=3)
        assert Edition.open(spark, output_dir).expirable(keep=1) == []

    latest = Edition.open(spark, output_dir)
    previous = Edition.open(spark, output_dir, 2)
    assert values(latest.read("amounts")) == [(week1, 1), (week2, 20), (week2, 20)]
    assert values(latest.read("amounts", [week1, week3])) == [(week1, 1)]
    assert values(previous.read("amounts")) == [(week1, 1), (week2, 20)]
    assert latest.notes == {"kept": "yes", "step": 3} and get_rewritten_weeks(
        spark, output_dir, "amounts"
    ) == [week2]
    assert [Path(folder).name for folder in latest.expirable(keep=1)] == [
        previous.run
    ] and not latest.expirable()
    with pytest.raises(FileNotFoundError):
        Edition.open(spark, output_dir, 4)
