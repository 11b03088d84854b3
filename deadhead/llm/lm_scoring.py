"""Score documents with an add-one smoothed unigram model and a log-bilinear model, both trained on the corpus."""

import hashlib
import math
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.llm.batches import (
    Batches,
    Columns,
    map_slices,
    sum_over_partitions,
    make_text_udf,
    slice_text_batches,
)
from deadhead.llm.documents import text_or_empty
from deadhead.llm.log_bilinear import END, LogBilinear, ModelShape
from deadhead.llm.words import Words, split_words
from deadhead.workspace import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_FIRST_WORD_UNIT = 2
_MAX_WORD_BYTES = 32
_ENCODED_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, units binary, tail array<string>
"""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: ModelShape = ModelShape(),
    head_words: int = 1 << 18,
    syncs: int = 3,
    seed: int = 0,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) that are not ``held_out``, then score every row.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's
    log10 probability under each model: ``base_score`` (add-one unigram) and ``score`` (log-bilinear). In the
    log-bilinear model, the most frequent words each have their own unit. All others are hashed into classes, each a
    unit whose probability is split among its words in proportion to their add-one counts. Both models are normalized
    over the training vocabulary plus one unknown token. An out-of-vocabulary word uses that token's count and is
    otherwise scored like the words in its class.

    Counts are exact for the entire vocabulary. Up to ``head_words`` frequent words use a map-side lookup and the rest
    use a join. This limits skew: no join key accounts for more than 1 / ``head_words`` of the training tokens.
    Training runs for one epoch. Texts are hash-partitioned into at least two shards of about ``shard_tokens`` tokens,
    whose model replicas are averaged ``syncs`` times. The output is therefore independent of how ``docs`` is
    partitioned.

    Null text is treated as empty (only the end token), long text is not truncated, and a null ``held_out`` is treated
    as false. Rows with null or duplicate ids are counted and scored individually, and other columns are ignored. Both
    scores are 0 if there are no training rows, and empty input produces an empty result.
    """
    if (
        not _FIRST_WORD_UNIT
        <= shape.far_units
        <= shape.units
        < shape.units + shape.classes
        <= 1 << 16
    ):
        raise ValueError(
            "A model needs 2 <= far_units <= units, a class, and at most 65,536 units and classes in all"
        )
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(F.col("doc_id").cast("long"), held_out, text_or_empty())
    partial_counts = map_slices(
        texts.filter("NOT held_out").select("text"),
        _count_tokens,
        "token string, n long",
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    totals = counts.agg(
        F.sum("n"),
        F.count("*"),
        F.sum(F.when(F.col("token") == _END_TOKEN, F.col("n"))),
    ).first()
    n_tokens, n_distinct, n_ends = (total or 0 for total in totals)
    smoothed_total = n_tokens + n_distinct + 1
    head = _select_head_words(counts, head_words)
    shape = shape._replace(units=min(shape.units, len(head) + _FIRST_WORD_UNIT))
    unigram = _unigram(
        counts, n_ends, head[: shape.units - _FIRST_WORD_UNIT], shape.classes
    )

    encoded = map_slices(
        texts, partial(_encode, head=head, n_ends=n_ends, shape=shape), _ENCODED_SCHEMA
    )
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))
    n_shards = max(-(-n_tokens // shard_tokens), 2)
    weights = _train(
        encoded.filter("NOT held_out"), unigram, shape, n_shards, syncs, seed
    )

    tail = encoded.select("row", F.explode("tail").alias("token")).join(counts, "token")
    tail = tail.select(
        "row", F.lit(1).alias("n_known"), F.log10(F.col("n") + 1).alias("log_counts")
    )
    scored = encoded.withColumn("gain", _log_prob_gain(unigram, shape, weights)).drop(
        "units", "tail"
    )
    # Add the tail tokens' contributions to their documents with a union and one aggregation to avoid a join.
    passthrough_aggs = (
        F.max(column).alias(column)
        for column in ("doc_id", "held_out", "n_tokens", "gain")
    )
    sum_aggs = (F.sum(column).alias(column) for column in ("n_known", "log_counts"))
    doc_totals = (
        scored.unionByName(tail, allowMissingColumns=True)
        .groupBy("row")
        .agg(*passthrough_aggs, *sum_aggs)
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(smoothed_total)
    return doc_totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    """Tokenize a batch, replacing long words with digests so any frequent word fits in the map-side lookup table."""
    words = split_words(pc.ascii_lower(batch["text"]))
    vocabulary = words.vocabulary
    is_long = pc.greater(pc.binary_length(vocabulary), _MAX_WORD_BYTES)
    digests = pa.array(
        map(_hash_word, vocabulary.filter(is_long).to_pylist()), vocabulary.type
    )
    return words._replace(vocabulary=pc.replace_with_mask(vocabulary, is_long, digests))


def _hash_word(word: str) -> str:
    """Return a 128-bit digest, prefixed with a space so it cannot collide with a real word."""
    return f" {hashlib.blake2b(word.encode(), digest_size=16).hexdigest()}"


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    words = _tokenize_batch(batch)
    tokens = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    return {"token": tokens, "n": np.append(np.bincount(words.codes), len(batch))}


def _select_head_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` top words by descending count, using a count threshold to avoid sorting the vocabulary."""
    words = counts.filter(F.col("token") != _END_TOKEN)
    histogram = words.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toArrow()
    head_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    head = words.filter(
        F.col("n") >= int(head_counts.min(initial=np.iinfo(np.int64).max))
    ).toArrow()
    return head.sort_by([("n", "descending"), ("token", "ascending")]).combine_chunks()


def _classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each token to a class using CRC32, which matches Spark's ``crc32``."""
    return (
        np.fromiter(
            map(zlib.crc32, tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)),
            np.int64,
        )
        % n_classes
    )


def _unigram(
    counts: DataFrame, n_ends: int, unit_words: pa.Table, n_classes: int
) -> np.ndarray:
    """Return each unit's add-one probability, in order: `END`, `RARE`, ``unit_words``, then the other words' classes."""
    grouped_by_class = counts.filter(F.col("token") != _END_TOKEN).groupBy(
        F.crc32("token") % n_classes
    )
    totals = dict(grouped_by_class.agg(F.sum(F.col("n") + 1)).collect())
    word_counts = unit_words["n"].to_numpy() + 1
    unit_word_totals = np.bincount(
        _classes(unit_words["token"], n_classes), word_counts, n_classes
    )
    # Split the unknown token's count across RARE and the classes so no unit has zero probability.
    pseudocount = 1 / (n_classes + 1)
    class_counts = (
        np.array([totals.get(index, 0) for index in range(n_classes)])
        - unit_word_totals
        + pseudocount
    )
    unit_counts = np.concatenate([[n_ends + 1, pseudocount], word_counts, class_counts])
    return unit_counts / unit_counts.sum()


def _encode(
    batch: pa.RecordBatch, head: pa.Table, n_ends: int, shape: ModelShape
) -> Columns:
    """Encode each text as unit ids, with its head words' base score terms and the ``tail`` tokens to join later."""
    words = _tokenize_batch(batch)
    ranks = (
        pc.index_in(words.vocabulary, head["token"])
        .fill_null(len(head))
        .to_numpy()[words.codes]
    )
    in_head = ranks < len(head)
    classes = _classes(words.vocabulary, shape.classes)[words.codes]
    units = np.where(
        ranks + _FIRST_WORD_UNIT < shape.units,
        ranks + _FIRST_WORD_UNIT,
        shape.units + classes,
    )
    units = np.insert(units, np.cumsum(words.counts), END).astype("<u2")
    n_head = np.bincount(words.rows[in_head], minlength=len(batch))
    tail_ends = np.cumsum(words.counts - n_head)
    return {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": words.counts + 1,
        "n_known": n_head + (n_ends > 0),
        "log_counts": words.sum_per_text(np.log10(np.append(head["n"], 0) + 1)[ranks])
        + math.log10(n_ends + 1),
        "units": [
            text.tobytes() for text in np.split(units, np.cumsum(words.counts + 1)[:-1])
        ],
        "tail": pa.ListArray.from_arrays(
            np.append(0, tail_ends), words.vocabulary.take(words.codes[~in_head])
        ),
    }


def _unpack_units(encoded_texts: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(encoded_texts.to_pylist()), "<u2")


def _train(
    encoded: DataFrame,
    unigram: np.ndarray,
    shape: ModelShape,
    n_shards: int,
    syncs: int,
    seed: int,
) -> np.ndarray:
    """Train one epoch in ``syncs`` rounds, each ending with a token-weighted mean of shard weights and Adagrad sums."""

    def train_shard(batches: Batches, state: np.ndarray, sync_round: int) -> np.ndarray:
        model = LogBilinear(unigram, shape, state[0])
        n_tokens = 0
        model.squares[:] = state[1]
        rng = np.random.default_rng([seed, sync_round, TaskContext.get().partitionId()])
        for batch in slice_text_batches(batches, "units"):
            model.train(units := _unpack_units(batch["units"]), rng)
            n_tokens += len(units)
        return np.append([model.weights, model.squares], 1) * n_tokens

    initial_model = LogBilinear(unigram, shape, seed=seed)
    doc_hash = F.xxhash64("doc_id", "units")
    state = np.array([initial_model.weights, initial_model.squares])
    zero_value = np.zeros(state.size + 1, np.float32)
    for sync_round in range(syncs):
        texts = encoded.select("units", doc_hash.alias("draw")).filter(
            F.pmod(F.shiftright("draw", 40), syncs) == sync_round
        )
        shards = texts.repartitionById(
            n_shards, F.pmod("draw", n_shards).cast("int")
        ).sortWithinPartitions("draw")
        total = sum_over_partitions(
            shards, partial(train_shard, state=state, sync_round=sync_round), zero_value
        )
        state = total[:-1].reshape(state.shape) / total[-1] if total[-1] else state
    return state[0]


def _log_prob_gain(
    unigram: np.ndarray, shape: ModelShape, weights: np.ndarray
) -> Column:
    """Return each text's log10 probability under the log-bilinear model minus that under the unigram model."""
    log_normalizers = LogBilinear(unigram, shape, weights).log_normalisers()

    def compute_gain(encoded_texts: pa.Array) -> Columns:
        units = _unpack_units(encoded_texts)
        log_ratios = LogBilinear(unigram, shape, weights).log_ratios(
            units, log_normalizers
        )
        text_offsets = np.append(0, np.flatnonzero(units == END)[:-1] + 1)
        return {"log10": np.add.reduceat(log_ratios, text_offsets) / math.log(10)}

    return make_text_udf(compute_gain, "log10 double")("units").log10
