"""Record linkage for duplicate cities, without an all-pairs comparison in any block.

Two records match if, ignoring case and surrounding spaces, they have the same state and names within
edit distance 1, and if both their latitudes and their longitudes differ by less than `NEAR_DEGREES`.

Names one edit apart share a blocking key, or *pattern*: the name with a wildcard at one position. Within a block,
records are binned into a grid with cell size `NEAR_DEGREES`. All records in a cell match, so one edge per record
connects the cell, and one edge connects two neighbouring cells. Each record is therefore compared with only
its best candidate per neighbouring cell, which yields the same connected components as comparing all pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.operators.joins import aggregate_per_key
from deadhead.operators.lookups import filter_geocoded_cities
from deadhead.operators.sequences import RunningAggregate, Sequences
from deadhead.workspace import materialize

NEAR_DEGREES = 0.125

_AXES = ("latitude", "longitude")

# (north, east) offsets from a cell to itself and half of its neighbours; the other half are covered by symmetry.
_NEIGHBOR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def build_duplicate_city_edges(cities: DataFrame) -> DataFrame:
    """Return enough edges (``one``, ``other``) between city codes to connect each group of duplicate records."""
    records = _with_shared_patterns(cities)
    offsets = F.array(
        *(
            F.struct(F.lit(north).alias("north"), F.lit(east).alias("east"))
            for north, east in _NEIGHBOR_OFFSETS
        )
    )
    roles = F.explode(F.array(F.lit(True), F.lit(False))).alias("is_partner")
    entries = records.select("*", F.inline(offsets)).select("*", roles)

    # Shift each candidate (``is_partner``) by its offset into the cell of the probe records (``is_seeker``). It is
    # within the latitude threshold if and only if it now lies north of the probe, or the offset was not northward.
    # Sorted by ``height`` within the cell, these are the candidates that follow the probe.
    north, east = (
        F.when(F.col("is_partner"), F.col(offset_col)).otherwise(0)
        for offset_col in ("north", "east")
    )
    grid_row, grid_col = (
        F.floor(F.col(axis) / NEAR_DEGREES).cast("double") for axis in _AXES
    )
    lat_in_cell = F.col("latitude") - grid_row * NEAR_DEGREES
    entries = entries.withColumns(
        {
            "row": grid_row + north,
            "column": grid_col + east,
            "height": F.when(
                F.col("is_partner") & (F.col("north") == 0), NEAR_DEGREES
            ).otherwise(lat_in_cell),
            "is_seeker": ~F.col("is_partner"),
        }
    )
    # The best of those candidates is the one whose longitude lies furthest in the probe's direction.
    lon_score = (F.col("longitude") * F.col("east")).alias("reach")
    candidate = F.when(F.col("is_partner"), F.struct(lon_score, "cty_code", *_AXES))
    cell_sequences = Sequences.of(
        entries,
        ["pattern", "north", "east", "row", "column"],
        ["height", "is_seeker", "cty_code"],
    )
    probes = cell_sequences.with_later(
        best=RunningAggregate.max(candidate)
    ).rows.filter("is_seeker")
    distance = F.greatest(
        *(F.abs(F.col(axis) - F.col(f"best.{axis}")) for axis in _AXES)
    )
    matches = probes.filter(distance < NEAR_DEGREES)
    return matches.select(
        F.col("cty_code").alias("one"), F.col("best.cty_code").alias("other")
    )


def _with_shared_patterns(cities: DataFrame) -> DataFrame:
    """Return one row per record and pattern, keeping only patterns shared by at least two records."""
    normalized = filter_geocoded_cities(cities).select(
        "cty_code",
        "place.*",
        F.trim(F.lower("cty_name")).alias("name"),
        F.trim(F.lower("cty_state")).alias("state"),
    )
    name, position = F.col("name"), F.col("position")

    def build_pattern(masked_chars: int) -> Column:
        remainder = F.concat(
            F.left(name, position), F.substr(name, position + 1 + masked_chars)
        )
        return F.struct("state", position, F.sha1(remainder).alias("rest"))

    # The wildcard either replaces a character of the name or marks an insertion.
    patterns = F.array_distinct(
        F.array(build_pattern(masked_chars=1), build_pattern(masked_chars=0))
    )
    records = (
        normalized.dropna()
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(name))))
        .select("cty_code", *_AXES, F.explode(patterns).alias("pattern"))
    )
    shared = aggregate_per_key(
        records, ["pattern"], F.count("*").alias("records")
    ).filter(F.col("records") > 1)
    return materialize(records.join(shared, "pattern", "semi"))
