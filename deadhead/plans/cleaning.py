"""Repair data quality issues in legheader that exclude legs from the audit or cause false gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import nullify_time_sentinels
from deadhead.functions.text import loosely
from deadhead.operators.joins import aggregate_per_key
from deadhead.operators.scope import COMPLETED
from deadhead.plans.groups import city_merge_groups
from deadhead.plans.quality import duplicate_legs
from deadhead.schemas import LEG_COLUMNS
from deadhead.sources.files import check_no_path_overlap, replace_table
from deadhead.sources.tables import DispatchTables, Source, resolve_tables
from deadhead.workspace import materialize, new_scratch_path

_TIMESTAMP_COLUMNS = ("lgh_startdate", "lgh_rstartdate", "lgh_renddate", "lgh_enddate")


def clean_leg_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a repaired ``legheader.parquet`` for the audit, and return it with each leg's ``repair_count``.

    A status, driver or tractor that differs only in case or trailing spaces from ``CMP``, or from exactly one profile's
    id, takes that spelling. A city takes the most used code of its place, and a placeholder time becomes null. Legs
    that are then `duplicate_legs` go to ``quarantine/`` with their ``kept_leg``. ``repairs/`` logs every changed value,
    of removed legs too. Cleaning the result again changes nothing, and the source is never replaced.
    """
    output = output or new_scratch_path(spark, "clean-legs")
    tables = resolve_tables(spark, source)
    check_no_path_overlap(tables["legheader"], f"{output}/legheader.parquet")
    repaired = materialize(
        _repair_legs(tables, materialize(city_merge_groups(spark, tables)))
    )
    duplicates = duplicate_legs(spark, tables.replacing(legheader=repaired))
    duplicates = materialize(
        duplicates.select(F.col("leg_number").alias("lgh_number"), "kept_leg")
    )
    replace_table(
        repaired.select("lgh_number", F.inline("repairs")), f"{output}/repairs"
    )
    replace_table(
        repaired.join(duplicates, "lgh_number").select(*LEG_COLUMNS, "kept_leg"),
        f"{output}/quarantine",
    )
    deduped = repaired.join(duplicates, "lgh_number", "anti").select(
        *LEG_COLUMNS, F.size("repairs").alias("repair_count")
    )
    return replace_table(deduped, f"{output}/legheader.parquet")


def _repair_legs(tables: DispatchTables, city_groups: DataFrame) -> DataFrame:
    """Return all legs with repaired values and a ``repairs`` array describing each change."""
    canonical_codes = city_groups.filter("cty_code != main_code").select(
        "cty_code", "main_code"
    )
    lookups = {
        "lgh_driver1": (
            loosely,
            _get_unambiguous_ids(tables["manpowerprofile"], "mpp_id"),
        ),
        "lgh_tractor": (
            loosely,
            _get_unambiguous_ids(tables["tractorprofile"], "trc_number"),
        ),
        "lgh_startcity": (F.col, canonical_codes),
        "lgh_endcity": (F.col, canonical_codes),
    }
    status = F.col("lgh_outstatus")
    repair_exprs = {
        column: nullify_time_sentinels(column) for column in _TIMESTAMP_COLUMNS
    }
    repair_exprs["lgh_outstatus"] = F.when(
        loosely(status) == COMPLETED.lower(), COMPLETED
    ).otherwise(status)
    legs = tables["legheader"]
    for column, (key_fn, lookup) in lookups.items():
        legs = legs.join(
            lookup.toDF("key", f"proper_{column}"),
            key_fn(column) == F.col("key"),
            "left",
        ).drop("key")
        repair_exprs[column] = F.coalesce(f"proper_{column}", column)
    repairs = F.array_compact(
        F.array(
            *(_repair_log_entry(column, expr) for column, expr in repair_exprs.items())
        )
    )
    return legs.withColumns({"repairs": repairs, **repair_exprs}).select(
        *LEG_COLUMNS, "repairs"
    )


def _get_unambiguous_ids(profiles: DataFrame, column: str) -> DataFrame:
    """Return a lookup from normalized to original ID, excluding normalized IDs shared by multiple profiles."""
    normalized = profiles.withColumn("loose", loosely(column))
    id_counts = aggregate_per_key(
        normalized,
        ["loose"],
        F.min(column).alias(column),
        F.count("*").alias("profiles"),
    )
    return id_counts.filter("profiles = 1").drop("profiles")


def _repair_log_entry(column: str, value: Column) -> Column:
    old = F.col(column).cast("string").alias("old_value")
    new = value.cast("string").alias("new_value")
    return F.when(
        ~value.eqNullSafe(F.col(column)),
        F.struct(F.lit(column).alias("column_name"), old, new),
    )
