"""Predict, at leg completion, the risk that the following drive will go unrecorded.

Driver, city and the other categorical features have too high a cardinality for one-hot encoding. Each value
is instead target-encoded as its historical log-odds of a gap relative to the fleet's, then fed to a logistic
regression. The encodings stay in a table, so the model's memory footprint doesn't grow with the fleet.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import midnight, week_of
from deadhead.operators.audit import Audit
from deadhead.operators.lookups import NO_ORDER, with_fleet_manager, with_order
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.files import replace_table
from deadhead.sources.tables import Source
from deadhead.workspace import materialize, new_scratch_path

FEATURE_COLUMNS = (
    "driver_name",
    "fleet_manager",
    "end_city_state",
    "update_user",
    "load",
    "length",
)

# Pseudo-count, in legs, used to smooth each value's gap rate toward the fleet-wide rate.
_SMOOTHING_WEIGHT = 30
_NUM_FOLDS = 5


def build_labeled_examples(audit: Audit) -> DataFrame:
    """Return legs with a non-null ``is_gap`` label and their `FEATURE_COLUMNS`. No feature uses a later leg."""
    legs = with_order(
        audit.compared.dropna(subset="is_gap"), audit.lookups["orderheader"]
    )
    legs = with_fleet_manager(legs, audit.tables["manpowerprofile"]).withColumns(
        {
            "load": F.when(F.col("leg_order") == NO_ORDER, "empty").otherwise(
                F.col("stop_count").cast("string")
            ),
            "length": F.floor(F.log2(F.greatest("leg_miles", F.lit(1)))).cast("string"),
        }
    )
    return legs.select("leg_number", "start_time", "is_gap", *FEATURE_COLUMNS).fillna(
        ""
    )


@dataclass(frozen=True)
class GapRiskModel:
    """Target encodings (``excess`` log-odds of a gap per feature value) and the regression fitted on them."""

    rates: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> GapRiskModel:
        """Fit the model on ``examples`` from `build_labeled_examples`."""
        examples = examples.withColumn(
            "fold", F.pmod(F.hash("leg_number"), F.lit(_NUM_FOLDS))
        )
        encodings = materialize(_compute_target_encodings(examples))
        # Use out-of-fold encodings to avoid target leakage.
        features_df = _with_features(examples, encodings, F.get("without_fold", "fold"))
        # Add one all-zero example per class so the fit is defined even if the history is empty or single-class.
        neutral_examples = examples.sparkSession.range(2).select(
            array_to_vector(F.lit([0.0] * len(FEATURE_COLUMNS))),
            F.col("id").cast("boolean"),
        )
        train_df = features_df.select("features", "is_gap").union(neutral_examples)
        train_df = train_df.withColumn("label", F.col("is_gap").cast("double"))
        return cls(
            encodings.drop("without_fold"),
            LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df),
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        replace_table(self.rates, f"{folder}/rates")
        self.regression.write().overwrite().save(f"{folder}/regression")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> GapRiskModel:
        """Load a model written to ``folder`` by `save`."""
        return cls(
            spark.read.parquet(f"{folder}/rates"),
            LogisticRegressionModel.load(f"{folder}/regression"),
        )

    def score(self, legs: DataFrame) -> DataFrame:
        """Add the predicted gap probability as ``risk``. ``legs`` must contain the `FEATURE_COLUMNS`."""
        predictions = self.regression.transform(
            _with_features(legs, self.rates, F.col("excess"))
        )
        return predictions.select(
            *legs.columns, vector_to_array("probability")[1].alias("risk")
        )


def gap_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
    train_before: date | None = None,
) -> DataFrame:
    """Train the gap risk model on legs before ``train_before``, save it, and score the later legs.

    ``train_before`` defaults to the earliest week start in ``scope``, or the start of today's reporting week
    if it has no weeks. Training uses all earlier weeks; only legs in ``scope`` are scored.
    """
    output = output or new_scratch_path(spark, "gap-risk")
    examples = materialize(
        build_labeled_examples(Audit.of(spark, source, scope.over_all_weeks()))
    )
    is_training = F.col("start_time") < midnight(
        train_before or min(scope.weeks or Scope.of_run().weeks)
    )
    GapRiskModel.fit(examples.filter(is_training)).save(f"{output}/model")
    inference_df = examples.withColumn("week_start", week_of("start_time")).filter(
        ~is_training & scope.in_weeks()
    )
    predictions = GapRiskModel.load(spark, f"{output}/model").score(inference_df)
    return predictions.select("leg_number", "is_gap", "risk")


def _compute_target_encodings(examples: DataFrame) -> DataFrame:
    """Compute each feature value's encoding over all examples (``excess``) and out of fold (``without_fold``)."""
    leg_count, gap_count = examples.select(F.count("*"), F.count_if("is_gap")).first()
    fleet_rate = (gap_count + 1) / (leg_count + 2)

    def excess_log_odds(condition: Column) -> Column:
        positive_weight = (
            F.count_if(condition & F.col("is_gap")) / fleet_rate + _SMOOTHING_WEIGHT
        )
        negative_weight = (
            F.count_if(condition & ~F.col("is_gap")) / (1 - fleet_rate)
            + _SMOOTHING_WEIGHT
        )
        return F.log(positive_weight / negative_weight)

    feature_values = examples.unpivot(
        ["fold", "is_gap"], FEATURE_COLUMNS, "trait", "value"
    )
    return feature_values.groupBy("trait", "value").agg(
        excess_log_odds(F.lit(True)).alias("excess"),
        F.array(
            *(excess_log_odds(F.col("fold") != fold) for fold in range(_NUM_FOLDS))
        ).alias("without_fold"),
    )


def _with_features(
    legs: DataFrame, encodings: DataFrame, encoding_expr: Column
) -> DataFrame:
    """Add a ``features`` vector of ``encoding_expr``, looked up per feature in ``encodings``. Unseen values get 0."""
    for feature in FEATURE_COLUMNS:
        lookup_df = encodings.filter(F.col("trait") == feature).withColumnRenamed(
            "value", feature
        )
        legs = legs.join(lookup_df, feature, "left").select(
            *legs.columns, F.zeroifnull(encoding_expr).alias(f"{feature}_excess")
        )
    return legs.withColumn(
        "features",
        array_to_vector(F.array(*(f"{feature}_excess" for feature in FEATURE_COLUMNS))),
    )
