"""Estimate road distances for lanes missing from the mileage table, using a model trained on known lanes."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.numbers import great_circle_miles
from deadhead.functions.text import format_city_label
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import LANE_KEYS, count_gaps_per_lane
from deadhead.operators.joins import aggregate_per_key
from deadhead.operators.lookups import filter_geocoded_cities
from deadhead.operators.routes import filter_valid_lanes
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.tables import Source
from deadhead.workspace import materialize

# Hold out lanes whose origin code is a multiple of this value, to evaluate on unseen origins.
_HOLDOUT_MODULUS = 5

# States are hashed into this many features, so model size is independent of the city table.
_NUM_FEATURES = 512


def lane_distance_model(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Predict miles for gap lanes with no known distance (kind ``gap``) and for held-out lanes (``test``)."""
    audit = Audit.of(spark, source, scope)
    known_lanes = filter_valid_lanes(audit.tables["lane_miles"]).withColumnRenamed(
        "miles", "actual_miles"
    )
    lanes = _with_endpoints(
        known_lanes.join(count_gaps_per_lane(audit.gaps), list(LANE_KEYS), "full"),
        audit.tables["city"],
    )
    kind = (
        F.when(F.isnull("actual_miles"), "gap")
        .when(F.col("origin_code") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    lanes = materialize(lanes.withColumn("kind", kind))
    is_training = F.col("kind") == "train"
    predictions = estimate_miles(lanes.filter(is_training), lanes.filter(~is_training))
    return predictions.select(*LANE_KEYS, "kind", "actual_miles", "predicted_miles")


def estimate_miles(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit a model on ``actual_miles`` in ``train_df`` and add ``predicted_miles`` to ``inference_df``.

    The target is the log detour ratio, log(road miles / great-circle miles), which keeps predictions positive
    and weights errors relative to distance. Features are lane length and the origin and destination states,
    since road circuity varies by state. Falls back to the great-circle distance if ``train_df`` is empty.
    """
    direct_miles = F.greatest(
        great_circle_miles(F.col("origin_place"), F.col("destination_place")),
        F.lit(1.0),
    )
    if train_df.isEmpty():
        return inference_df.withColumn("predicted_miles", direct_miles)
    length_features = {
        "length": F.log(direct_miles),
        "shortness": 1 / F.sqrt(direct_miles),
    }
    hasher = FeatureHasher(
        inputCols=[*length_features, "origin_state", "destination_state"],
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    examples = train_df.withColumns(
        {**length_features, "label": F.log(F.col("actual_miles") / direct_miles)}
    )
    model = LinearRegression(
        solver="normal", regParam=1e-4, predictionCol="detour"
    ).fit(hasher.transform(examples))
    predictions = model.transform(
        hasher.transform(inference_df.withColumns(length_features))
    )
    return predictions.select(
        *inference_df.columns, (direct_miles * F.exp("detour")).alias("predicted_miles")
    )


def _with_endpoints(lanes: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each endpoint's code, state and place, keeping only lanes between geocoded cities.

    A label shared by several cities resolves to the lowest city code.
    """
    attributes = {"code": "cty_code", "state": F.trim("cty_state"), "place": "place"}
    aggregates = (
        F.min_by(column, "cty_code").alias(name) for name, column in attributes.items()
    )
    city_lookup = aggregate_per_key(
        filter_geocoded_cities(cities).withColumn("label", format_city_label()),
        ["label"],
        *aggregates,
    )
    for endpoint in LANE_KEYS:
        lanes = lanes.join(
            city_lookup.toDF(endpoint, *(f"{endpoint}_{name}" for name in attributes)),
            endpoint,
        )
    return lanes
