"""Mix sources to target weights by capped water-filling, using only DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deadhead.llm.documents import text_or_empty, unique_column_name
from deadhead.llm.shuffles import join_lookup
from deadhead.llm.words import WORD_PATTERN
from deadhead.operators.numbering import number_rows
from deadhead.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFn = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 62
_BUCKET_BITS = 16
_BAND_BITS = 8


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Assign weights by source name. The key ``None`` matches the null source; unlisted sources get ``default``."""
    _validate_non_negative(default, *weights.values())
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named)), F.lit(list(named.values()))
    ).cast("map<string, double>")
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        F.try_element_at(weight_map, "source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    _validate_non_negative(*weights)
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("row_no") - 1) % len(weights)).cast("int"),
    )
    order = [F.asc_nulls_last("source")]
    return (
        lambda sources: number_rows(sources, order)
        .withColumn("weight", weight)
        .drop("row_no")
    )


class MixPlan:
    """A sampling plan for how often each row of ``docs`` (``doc_id``, ``text``, ``source``) appears in a training mix.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its own word count. The excess is redistributed by weight, or left unallocated if all sources
    are capped. Every document is included once per full epoch of its source. For the fractional epoch, documents are
    ordered by a hash of ``seed``, ID and text, and sampled up to the cutoff that brings the word count closest to the
    target. The target is therefore met to within half a document.

    Null text counts as zero words, long documents are never truncated, and the null source is treated like any other.
    Sources with zero words or zero weight contribute no rows. Rows with the same ID and text are sampled together.
    IDs may be null or duplicated, empty input produces an empty mix, and other columns are neither read nor modified.
    The result does not depend on partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFn,
        budget: float,
        max_epochs: float,
        seed: int = 0,
    ):
        _validate_non_negative(budget, max_epochs)
        self._docs = docs
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        )
        n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
        self._sizes = materialize(
            docs.select(
                "doc_id", "source", n_words.alias("size"), self._draw.alias("draw")
            )
        )
        totals = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
        sources = materialize(weight_fn(totals).withColumn("key", F.struct("source")))
        targets = sources.withColumn("target", _water_fill(sources, budget, max_epochs))
        targets = targets.withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        self._plan = materialize(
            targets.join(_cuts(self._sizes, targets), "key", "left")
        )

    def allocation(self) -> DataFrame:
        """Return each row's ``size`` and words sampled (``taken``), and its source's ``source_size`` and ``target``."""
        joined = join_lookup(
            self._sizes, F.struct("source"), self._plan, "plan", F.col("draw")
        )
        copies = _num_copies(F.col("plan"), F.col("draw"))
        sampled_words = (copies * F.col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            sampled_words,
            "source",
            copies,
        )

    def documents(self) -> DataFrame:
        """Return the training mix, with each row of ``docs`` repeated as many times as it is sampled."""
        plan_col = unique_column_name(self._docs, "plan")
        copy_col = unique_column_name(self._docs, "copy")
        joined = join_lookup(
            self._docs, F.struct("source"), self._plan, plan_col, self._draw
        )
        repeats = F.explode(
            F.array_repeat(F.lit(0), _num_copies(F.col(plan_col), self._draw))
        )
        return joined.withColumn(copy_col, repeats).drop(plan_col, copy_col)


def _validate_non_negative(*values: float) -> None:
    if not values or min(values) < 0:
        raise ValueError(
            "Weights, the budget and the epochs must be given and not be negative"
        )


def _num_copies(plan: Column, sample_hash: Column) -> Column:
    return (
        (plan.epochs + F.when(sample_hash < plan.cut, 1).otherwise(0))
        .cast("int")
        .alias("copies")
    )


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute per-source word targets by raising the words per unit of weight until no new source reaches its cap."""
    cap = F.col("source_size") * float(max_epochs)
    level, n_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * level
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * float(budget)
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("open_words"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            return F.least(cap, F.col("weight") * level)
        level = max(level, stats.open_words / stats.open_weight)
        n_capped = stats.n_full


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the sampling threshold (``cut``) for each source with a fractional epoch.

    Documents whose hash (``draw``) is below the threshold get one extra copy. The search scans the word totals of 256
    hash bands, then those of the 256 buckets in the band containing the threshold, and finally the hashes in one
    bucket. This way, no task sorts more than a small fraction of a source.
    """
    bucket = F.shiftright("draw", _DRAW_BITS - _BUCKET_BITS)
    hashes = sizes.select(
        F.struct("source").alias("key"), bucket.alias("bucket"), "draw", "size"
    )
    quota = F.col("target") - F.col("epochs") * F.col("source_size")
    quotas = targets.select("key", quota.alias("quota")).filter("quota > 0")
    words = F.sum("size").alias("words")
    totals = hashes.groupBy(
        "key", F.shiftright("bucket", _BUCKET_BITS - _BAND_BITS).alias("band"), "bucket"
    ).agg(words)
    bands = totals.groupBy("key", "band").agg(F.sum("words").alias("words"))
    bands = _find_quota_cutoff(bands.join(quotas, "key"), "band")
    buckets = _find_quota_cutoff(
        totals.join(bands.drop("words"), ["key", "band"]), "bucket"
    )
    hash_totals = (
        hashes.join(buckets.drop("words"), ["key", "bucket"])
        .groupBy("key", "quota", "draw")
        .agg(words)
    )
    round_up = (F.col("quota") * 2 >= F.col("words")).cast("long")
    return _find_quota_cutoff(hash_totals, "draw").select(
        "key", (F.col("draw") + round_up).alias("cut")
    )


def _find_quota_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first row where cumulative ``words`` exceeds ``quota``, with the quota left for that row."""
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("words")
    return df.withColumn("quota", F.col("quota") - preceding_words).filter(
        "quota >= 0 AND quota < words"
    )
