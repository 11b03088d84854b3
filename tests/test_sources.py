"""Tests for table loading, CSV I/O, database sources and shared storage."""

import csv
from dataclasses import replace
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from deadhead import DispatchTables, workspace
from deadhead.plans.quality import KeyCheckError, lookup_key_check
from deadhead.schemas import SchemaError
from deadhead.sources.files import read_csv, replace_csv
from tests.builders import BEXLEY, LOOKUP_TABLES, leg, values, write_tables
from tests.comparison import assert_same_rows


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, awkward_tables):
    legs = DispatchTables.from_folder(spark, awkward_tables)["legheader"]
    invalid_df = legs.drop("lgh_endcity").withColumn(
        "lgh_startdate", F.col("lgh_startdate").cast("timestamp")
    )
    with pytest.raises(
        SchemaError,
        match="lgh_startdate is timestamp, not timestamp_ntz; lgh_endcity is missing",
    ):
        DispatchTables.from_frames(legheader=invalid_df)["legheader"]


def test_catalog_table_allows_extra_and_reordered_columns(spark):
    source_df = spark.sql("SELECT 'M1' AS MPP_TEAMLEADER, 1 AS extra, 'A' AS mpp_id")
    source_df.createOrReplaceGlobalTempView("manpowerprofile")
    drivers = DispatchTables.from_catalog(spark, "global_temp")["manpowerprofile"]
    assert (drivers.columns, values(drivers)) == (
        ["mpp_id", "mpp_teamleader"],
        [("A", "M1")],
    )


def test_key_check_counts_violations_and_raises_in_strict_mode(spark, tmp_path):
    tractors = [
        ("T1", "570"),
        ("T1", "571"),
        ("T2", "570"),
        ("t2 ", "570"),
        (None, "570"),
        (None, "571"),
    ]
    tables = write_tables(
        tmp_path,
        tractorprofile=tractors,
        city=[*LOOKUP_TABLES["city"], (BEXLEY, "Again", "SC")],
    )
    failed_checks = lookup_key_check(spark, tables).filter("NOT passed")
    assert values(failed_checks) == [
        ("city", 4, 0, 1, 1, False),
        ("tractorprofile", 6, 2, 1, 2, False),
    ]
    with pytest.raises(KeyCheckError, match="city, tractorprofile$"):
        lookup_key_check(spark, tables, strict=True)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ,"\\\r\n#é', repeat=length)
    ]
    texts += [None, "NULL", r"\N", "x" * 100_000]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    schema = "first string, id int, time timestamp_ntz, last string"
    df = spark.createDataFrame(
        [(text, index, timestamp, text) for index, text in enumerate(texts)], schema
    )
    replace_csv(df, str(tmp_path / "rows"))
    assert_same_rows(read_csv(spark, str(tmp_path / "rows"), schema), df)

    stdlib_values = {}
    for path in (tmp_path / "rows").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_values.update(
                {int(row["id"]): row["last"] for row in csv.DictReader(file)}
            )
    assert stdlib_values == {index: text or "" for index, text in enumerate(texts)}


def test_cluster_requires_a_configured_checkpoint_dir():
    def make_fake_session(**settings):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=settings)

    assert (
        workspace.get_shared_dir(
            make_fake_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session())


def test_scratch_tables_are_written_to_shared_dir_and_deleted_on_exit(spark):
    with workspace.scratch_tables() as materialize:
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert workspace.get_shared_dir(spark) in file_uri
    fs, hadoop_path = workspace.get_hadoop_fs_and_path(spark, file_uri)
    assert not fs.exists(hadoop_path)
