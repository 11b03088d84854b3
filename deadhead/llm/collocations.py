"""Extract collocations per language by set-oriented mining of n-gram occurrences.

For each n-gram length, the stored `Occurrences` are merge-joined into candidates, the candidates are counted across
the corpus, and only occurrences of frequent candidates are stored for the next length.

The count and semi-join use `tallies`: each run emits its *distinct* candidates and receives the ones that are
frequent. Even the most common phrase therefore shuffles only one entry per run, and no phrase list is broadcast.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.llm.batches import map_arrow_partitions
from deadhead.llm.documents import text_or_empty
from deadhead.llm.occurrences import Occurrences
from deadhead.llm.shuffles import join_lookup
from deadhead.llm.storage import scratch_files
from deadhead.llm.tallies import BUNDLES_SCHEMA, COUNTS_SCHEMA, count_bucket
from deadhead.operators.numbering import number_rows
from deadhead.workspace import materialize, scratch_tables

UNKNOWN_LANGUAGE = "und"
FULL_SCORE = 1_000_000
RUN_BYTES = 16 << 20

PersistFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CollocationRules:
    """Candidate thresholds: 2 to ``max_words`` words, and at least ``min_count`` occurrences within a language.

    A candidate is dropped as a fragment if a longer one containing it has at least ``fragment_percent`` of its count.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_words < 2:
            raise ValueError("A collocation has at least two words")


def find_collocations(
    docs: DataFrame,
    rules: CollocationRules = CollocationRules(),
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Return all non-fragment candidates: ``lang``, ``phrase``, its count ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lowercased (A to Z only) and segmented at punctuation and line breaks; phrases never span segments.
    Occurrences may overlap. Splitting a phrase in two gives parts that occur ``l`` and ``r`` times, and the score
    floor(1,000,000 a² / (l r)), computed exactly. The lowest-scoring split is used, with ties going to the
    first. ``n`` is the total word count of the language.

    Null text is treated as empty and a null language as ``und``. Duplicate rows each count. A task holds ``run_bytes``
    of text, or one whole text if that is longer. Empty input returns an empty result, and other columns are ignored.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    with scratch_tables() as persist:
        word_counts, (unigrams, *ngrams) = _mine_frequent_phrases(
            docs.select(lang, text_or_empty()), rules, run_bytes, persist
        )
        levels = [_build_unigrams(unigrams)]
        for frequent_ngrams in ngrams:
            levels.append(
                persist(_join_subphrases(frequent_ngrams, levels[-1], persist))
            )
        pruned = (
            _drop_fragments(level, longer, rules)
            for level, longer in zip_longest(levels[1:], levels[2:])
        )
        scored = reduce(DataFrame.union, pruned).select(
            "id", "lang", "phrase", "a", _min_split_score().alias("cut")
        )
        totals = word_counts.groupBy("lang").agg(F.sum("n").alias("n"))
        scored = _salted_join(
            persist(scored),
            "lang",
            totals.withColumnRenamed("lang", "key"),
            "total",
            persist,
        )
        return materialize(
            scored.select(
                "lang", "phrase", "a", "cut.l", "cut.r", "total.n", "cut.score"
            )
        )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` per language by descending score, descending count and phrase, with a 1-based ``rank``.

    Rows are range-partitioned, sorted and numbered globally, so a large language is never ranked in a single task.
    """
    numbered = number_rows(
        collocations, ["lang", F.desc("score"), F.desc("a"), "phrase"]
    )
    by_language = numbered.groupBy(F.col("lang").alias("key"))
    language_offsets = by_language.agg(
        F.min("row_no").alias("row"), F.count("*").alias("n_rows")
    )
    ranked = join_lookup(
        numbered, F.col("lang"), materialize(language_offsets), "first", F.col("row_no")
    )
    ranked = ranked.select(
        *collocations.columns, (F.col("row_no") - F.col("first.row") + 1).alias("rank")
    )
    return ranked.filter(F.col("rank") <= limit)


def _mine_frequent_phrases(
    texts: DataFrame, rules: CollocationRules, run_bytes: int, persist: PersistFn
) -> tuple[DataFrame, list[DataFrame]]:
    """Return word counts per run and language, and the frequent n-grams of each length with their ``id`` and count."""
    with ExitStack() as cleanup:
        # Each relation has its own scratch directory, which is deleted as soon as the next relation is written.
        stacks = [cleanup.enter_context(ExitStack()) for _ in range(rules.max_words)]
        relations = [
            Occurrences(stack.enter_context(scratch_files(texts.sparkSession)))
            for stack in stacks
        ]
        write_words = partial(relations[0].write_words, run_bytes=run_bytes)
        word_counts = persist(
            map_arrow_partitions(texts, write_words, "run long, lang string, n long")
        )
        runs, levels = word_counts.select("run").distinct(), []
        for stack, relation, next_relation in zip_longest(
            stacks, relations, relations[1:]
        ):
            with stack, scratch_tables() as persist_temp:
                # Use as many buckets as runs, so each task processes about one run's worth of data.
                n_runs = max(runs.count(), 1)
                run_partitions = number_rows(runs, ["run"]).select(
                    "run", (F.col("row_no") - 1).cast("int").alias("place")
                )
                count_candidates = partial(relation.tally, n_buckets=n_runs)
                partial_counts = map_arrow_partitions(
                    run_partitions.repartitionById(n_runs, "place"),
                    count_candidates,
                    BUNDLES_SCHEMA,
                )
                merge_counts = partial(
                    count_bucket,
                    of_words=not levels,
                    n_buckets=n_runs,
                    min_count=rules.min_count,
                )
                counts = persist_temp(
                    map_arrow_partitions(
                        partial_counts.repartitionById(n_runs, "bucket"),
                        merge_counts,
                        COUNTS_SCHEMA,
                    )
                )
                levels.append(
                    persist(
                        counts.dropna(subset="id").select(
                            "id", "a", "word", "head", "tail"
                        )
                    )
                )
                if next_relation:
                    candidate_ids = (
                        counts.select("run", "place", "bucket", "ids")
                        .dropna()
                        .repartitionById(n_runs, "place")
                    )
                    extend = partial(
                        relation.extend, n_buckets=n_runs, longer=next_relation
                    )
                    runs = persist(
                        map_arrow_partitions(candidate_ids, extend, "run long")
                    )
        return word_counts, levels


def _build_unigrams(frequent_words: DataFrame) -> DataFrame:
    """Build the unigram level. ``starts`` has prefix counts, shortest first; ``ends`` suffix counts, longest first."""
    key = F.col("word").cast("string")
    word = F.substring_index(key, " ", -1)
    counts = F.array("a")
    lang = F.left(key, F.length(key) - F.length(word) - 1)
    return frequent_words.withColumns(
        {"lang": lang, "phrase": word, "starts": counts, "ends": counts}
    )


def _join_subphrases(
    frequent_ngrams: DataFrame, subphrases: DataFrame, persist: PersistFn
) -> DataFrame:
    """Join each n-gram to its prefix and suffix in ``subphrases`` to derive its text and subphrase counts."""
    key = F.col("id").alias("key")
    last_word = F.substring_index("phrase", " ", -1).alias("word")
    phrases = _salted_join(
        frequent_ngrams,
        "tail",
        subphrases.select(key, last_word, "ends"),
        "last",
        persist,
    )
    phrases = _salted_join(
        persist(phrases),
        "head",
        subphrases.select(key, "lang", "phrase", "starts"),
        "first",
        persist,
    )
    return phrases.select(
        *("id", "a", "head", "tail", "first.lang"),
        F.concat_ws(" ", "first.phrase", "last.word").alias("phrase"),
        F.array_append("first.starts", F.col("a")).alias("starts"),
        F.array_prepend("last.ends", F.col("a")).alias("ends"),
    )


def _salted_join(
    phrases: DataFrame, join_key: str, table: DataFrame, alias: str, persist: PersistFn
) -> DataFrame:
    """Join with salting to handle skew, since one word or language may account for a large share of all phrases."""
    key_counts = phrases.groupBy(F.col(join_key).alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    return join_lookup(
        phrases,
        F.col(join_key),
        persist(table.join(key_counts, "key")),
        alias,
        F.col("id"),
    )


def _drop_fragments(
    level: DataFrame, longer: DataFrame | None, rules: CollocationRules
) -> DataFrame:
    """Drop fragments of longer phrases. The next level suffices, since no phrase is more frequent than its parts."""
    if longer is None:
        return level
    superphrase_counts = longer.select(
        F.explode(F.array("head", "tail")).alias("part"), "a"
    )
    superphrase_counts = superphrase_counts.groupBy("part").agg(
        F.max("a").alias("cover")
    )
    is_fragment = 100 * F.col("cover") >= rules.fragment_percent * F.col("a")
    return level.join(
        superphrase_counts, (F.col("id") == F.col("part")) & is_fragment, "anti"
    )


def _min_split_score() -> Column:
    def score_split(k: Column) -> Column:
        left = F.get("starts", k - 1)
        right = F.get("ends", k)
        a, l, r = (count.cast("decimal(19, 0)") for count in (F.col("a"), left, right))
        score = F.call_function("div", a * a * FULL_SCORE, l * r)
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    return F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("starts") - 1), score_split)
    )
