"""Detect verbatim and paraphrased benchmark contamination using latent retrieval followed by exact verification."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deadhead.llm.batches import Columns, map_slices
from deadhead.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    text_or_empty,
    unique_column_name,
)
from deadhead.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    to_passages,
    fit_latent_space,
    l2_normalize,
)
from deadhead.llm.postings import Postings, expand_ranges, hash_word_pairs, hash_ngrams
from deadhead.llm.words import hash_normalized_words
from deadhead.sources.files import empty_table
from deadhead.workspace import materialize

_STRIDE = PASSAGE_WORDS // 2
# Number of leading words used as an answer's lookup key. Hits are then compared against the full answer.
_ANSWER_KEY_WORDS = 4
_NO_WORDS = np.empty(0, np.int64)
_LEAK_COLUMNS = {
    "item_id": "long",
    "near_word": "long",
    "cosine": "double",
    "overlap": "double",
    "answered": "boolean",
}
_LEAKS_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in {"document": DOCUMENT_KEY_TYPE, **_LEAK_COLUMNS}.items()
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that decide whether a document span matches a benchmark item.

    A passage is a candidate if its cosine similarity to a passage of the item is at least ``min_cosine`` and the two
    share at least ``min_shared_terms`` terms, which filters out projection noise. The *overlap* is the fraction of
    the item's words in its longest common subsequence (LCS) with the words around the candidate. It must reach
    ``min_overlap``, or only ``min_overlap_with_answer`` if the item's answer appears there verbatim. An item without
    an answer is treated as a completion task whose answer is its last ``closing_words`` words.

    Short matches occur by chance, so the LCS must have at least ``min_common_words`` words or cover the whole item.
    If ``min_quoted_words`` is set, any shared n-gram of that length is a leak regardless of cosine and overlap,
    which catches all partially quoted items.

    A separate exact search ensures that no verbatim copy is missed. Items of up to ``short_item_words`` words are
    found only by that search. Items below that length could occur in any text, so they must match a whole line.
    """

    min_cosine: float = 0.5
    min_shared_terms: int = 4
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    closing_words: int = 4
    min_common_words: int = 8
    short_item_words: int = 4
    min_quoted_words: int | None = None


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    space: LatentSpace | None = None,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the best match for each ``document`` (a `document_key`) and each ``item_id`` it contains.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching
    ignores case and punctuation. Each match has ``cosine``, ``overlap``, ``answered`` and ``near_word``, the word
    offset of its passage. ``space`` defaults to `fit_latent_space` on ``docs``.

    Texts of any length are searched map-side, in passages that overlap by 50%. Recall equals that of a brute-force
    comparison with all benchmark passages: the index only skips positions with too few of an item's words to satisfy
    ``rules``. The benchmark is sent to the tasks in blocks of about ``block_bytes``, and each block costs one scan
    of the corpus.

    Ties in overlap are broken by ``answered``, then by cosine, then by the latest position in the text. Documents
    and items without words never match. Ids may be null, duplicate rows produce one match, either table may be
    empty, and other columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty(),
        answer.cast("string").alias("answer"),
    )
    items = items.filter(F.col("text") != "").distinct()
    n_blocks = -(
        -(
            items.agg(
                F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))
            ).first()[0]
            or 0
        )
        // block_bytes
    )
    texts = docs.select(document_key().alias("document"), text_or_empty())
    block_matches = [empty_table(docs.sparkSession, _LEAKS_SCHEMA)]
    for block in range(n_blocks):
        space = space or fit_latent_space(docs)
        index = _BenchmarkIndex(
            items.filter(
                F.pmod(F.xxhash64(*items.columns), n_blocks) == block
            ).collect(),
            space,
            rules,
        )
        block_matches.append(
            materialize(
                map_slices(texts, partial(_search_batch, index=index), _LEAKS_SCHEMA)
            )
        )
    best_match = F.max(F.struct("overlap", "answered", "cosine", "near_word")).alias(
        "best"
    )
    matches = (
        reduce(DataFrame.unionByName, block_matches)
        .groupBy("document", "item_id")
        .agg(best_match)
    )
    return matches.select("document", "item_id", "best.*")


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the maximum ``overlap`` and the ``matches`` for each document row."""
    matches = F.sort_array(F.collect_list(F.struct(*leaks.drop("document").columns)))
    by_document = leaks.groupBy("document").agg(
        F.max("overlap").alias("overlap"), matches.alias("matches")
    )
    return (
        docs.select(document_key().alias("document"))
        .join(by_document, "document", "left")
        .select(
            "document.doc_id",
            F.isnotnull("overlap").alias("contaminated"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove the documents listed in ``leaks`` from ``docs``, preserving the schema."""
    join_key = unique_column_name(docs, "document")
    return docs.join(
        leaks.select(F.col("document").alias(join_key)),
        document_key() == F.col(join_key),
        "left_anti",
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    full_mask = unmatched = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        match_bits = unmatched & mask
        unmatched = ((unmatched + match_bits) | (unmatched - match_bits)) & full_mask
    return len(left) - unmatched.bit_count()


class _BenchmarkIndex:
    """Search index over one benchmark block, split into *probes*: passages that together cover each item.

    Every match that `check` accepts contains a *trace* of the item, i.e. a prefilter hit: a quoted n-gram, the answer
    prefix, or a minimum number of its rarer words. Comparing all passages around these hits with all of the item's
    probes therefore loses no recall.
    """

    def __init__(self, rows: Sequence[Row], space: LatentSpace, rules: LeakRules):
        self._space, self._rules = space, rules
        texts, answers = (
            hash_normalized_words([row[name] or "" for row in rows])
            for name in ("text", "answer")
        )
        self._items = [
            _BenchmarkItem(
                row.item_id,
                words,
                answer if len(answer) else words[-rules.closing_words :],
            )
            for row, words, answer in zip(rows, texts, answers)
            if len(words)
        ]
        self._sizes = np.array([len(item.words) for item in self._items], int)
        self._n_probes = np.where(
            self._sizes > rules.short_item_words, -(-self._sizes // PASSAGE_WORDS), 0
        )
        self._first_probes = np.cumsum(self._n_probes) - self._n_probes
        self._probes = [
            (item, max(min(probe * PASSAGE_WORDS, len(item.words) - PASSAGE_WORDS), 0))
            for item, n_probes in zip(self._items, self._n_probes)
            for probe in range(n_probes)
        ]
        self._owners = np.repeat(np.arange(len(self._items)), self._n_probes)
        self._offsets = np.array([start for _, start in self._probes], int)
        passages = [
            item.words[start : start + PASSAGE_WORDS] for item, start in self._probes
        ]
        self._terms = np.concatenate(
            [to_passages(words, space.n_terms) for words in (_NO_WORDS, *passages)]
        )
        # Scale the threshold, since an item shorter than a passage cannot reach as high a cosine similarity.
        self._thresholds = (
            rules.min_cosine * np.array(list(map(len, passages))) / PASSAGE_WORDS
        )
        # Out-of-vocabulary terms have a zero vector and are treated as the rarest.
        rarity = np.linalg.norm(space.term_vectors, axis=1)
        self._rarity = np.where(rarity > 0, rarity, rarity.max() + 1)
        self._post_traces()
        # Index every n-gram of the minimum quotation length under the probes in which it starts.
        ngram_size = rules.min_quoted_words
        spans = (
            item.words[start : start + PASSAGE_WORDS + ngram_size - 1]
            for item, start in self._probes
            if ngram_size
        )
        ngrams = [
            (np.unique(hash_ngrams(words, ngram_size)), probe)
            for probe, words in enumerate(spans)
        ]
        self._by_quotation = Postings(*_flatten_keys(ngrams))

        # An exact match contains the whole item, so seed the search with its rarest bigram. Single words are doubled.
        keys, self._seed_places = _select_seed_bigrams(
            [_pad_single_word(item.words) for item in self._items], self._rarity
        )
        self._by_seed = Postings(keys, np.arange(len(keys)))
        self._sums = np.array([item.words.sum() for item in self._items], np.int64)

    def _post_traces(self) -> None:
        """Index each item's answer prefix and rare words. Rarity affects only selectivity, not the results."""
        rules = self._rules
        rare_words = []
        answer_keys = defaultdict(list)
        weights = np.split(
            _weights([item.words for item in self._items], self._rarity),
            np.cumsum(self._sizes),
        )
        prefixes = [item.answer[:_ANSWER_KEY_WORDS] for item in self._items]
        prefix_counts = Counter(prefix.tobytes() for prefix in prefixes)
        self._quorums = np.zeros(len(self._items), int)
        for item_idx in np.flatnonzero(self._n_probes).tolist():
            words, prefix, order = (
                self._items[item_idx].words,
                prefixes[item_idx],
                np.argsort(-weights[item_idx]),
            )
            min_overlap = rules.min_overlap
            # An answer such as "yes" is too common to index, so the rare words must also cover the lower threshold.
            if (
                _get_word_rarities(prefix, self._rarity).sum()
                - np.log(prefix_counts[prefix.tobytes()])
                > weights[item_idx].mean()
            ):
                answer_keys[len(prefix)].append(
                    (hash_ngrams(prefix, len(prefix)), item_idx)
                )
            else:
                min_overlap = min(min_overlap, rules.min_overlap_with_answer)
            n_required = min(
                max(int(min_overlap * len(words)), rules.min_common_words, 1),
                len(words),
            )
            max_missing = len(words) - n_required
            # A paraphrase omits at most ``max_missing`` words. Index more than that and record how many must remain.
            indexed_words, counts = np.unique(
                words[order[: max_missing + n_required // 4 + 1]], return_counts=True
            )
            self._quorums[item_idx] = (np.cumsum(np.sort(counts)) > max_missing).sum()
            rare_words.append((hash_ngrams(indexed_words, 1), item_idx))
        self._rare_words, self._rare_owners = _flatten_keys(rare_words)
        self._by_answer = {
            length: Postings(*_flatten_keys(keys))
            for length, keys in answer_keys.items()
        }

    def _quotations(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and probe indices of n-grams in ``words`` that may quote an item."""
        if self._rules.min_quoted_words:
            yield from self._by_quotation.find(
                hash_ngrams(words, self._rules.min_quoted_words)
            )

    def _traces(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item indices and start positions of all prefilter hits in ``words``."""
        for positions, probes in self._quotations(words):
            yield self._owners[probes], positions
        for length, postings in self._by_answer.items():
            for positions, item_idxs in postings.find(hash_ngrams(words, length)):
                yield item_idxs, positions
        by_word = Postings(hash_ngrams(words, 1), np.arange(len(words)))
        window_sizes = self._sizes + 2 * _margin(self._sizes)
        for hits, positions in by_word.find(self._rare_words, self._rare_owners):
            hits, positions = _unpack_pairs(_pack_sorted_pairs(hits, positions))
            # A hit counts toward windows that begin between ``starts`` and ``ends``: those that cover it but not the
            # same word's previous hit. A window qualifies if the number of open ranges reaches the item's minimum.
            item_idxs = self._rare_owners[hits]
            min_starts = (np.roll(positions, 1) + 1) * (np.diff(hits, prepend=-1) == 0)
            starts = _pack_sorted_pairs(
                item_idxs, np.maximum(positions - window_sizes[item_idxs], min_starts)
            )
            ends = _pack_sorted_pairs(item_idxs, positions)
            threshold_idxs = np.arange(len(hits)) + self._quorums[item_idxs] - 1
            yield _unpack_pairs(
                ends[
                    (threshold_idxs < len(hits))
                    & (starts.take(threshold_idxs, mode="clip") <= ends)
                ]
            )

    def _pairings(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, passage starts, probes) for passage-probe pairs whose `check` window has a prefilter hit."""
        for item_idxs, positions in (
            _unpack_pairs(_pack_sorted_pairs(*hits))
            for hits in self._traces(words)
            if len(hits[0])
        ):
            rows = np.searchsorted(text_offsets, positions, side="right") - 1
            sizes = self._sizes[item_idxs]
            # Compute the range of possible item start offsets in the text, then merge overlapping ranges.
            lows = positions - text_offsets[rows] - sizes - _margin(sizes)
            highs = positions - text_offsets[rows] + _margin(sizes)
            is_boundary = (
                (np.diff(item_idxs) != 0)
                | (np.diff(rows) != 0)
                | (lows[1:] > highs[:-1])
            )
            is_first = np.append(True, is_boundary)
            is_last = np.append(is_boundary, True)
            item_idxs = item_idxs[is_first]
            rows = rows[is_first]
            lows = lows[is_first]
            highs = highs[is_last]
            for range_idxs, probes in expand_ranges(
                self._first_probes[item_idxs], self._n_probes[item_idxs]
            ):
                text_idxs = rows[range_idxs]
                probe_offsets = self._offsets[probes]
                first = -(-np.maximum(lows[range_idxs] + probe_offsets, 0) // _STRIDE)
                last = (
                    np.minimum(
                        highs[range_idxs] + probe_offsets,
                        text_offsets[text_idxs + 1] - text_offsets[text_idxs] - 1,
                    )
                    // _STRIDE
                )
                for pair_idxs, strides in expand_ranges(
                    first, np.maximum(last - first + 1, 0)
                ):
                    yield text_idxs[pair_idxs], text_offsets[
                        text_idxs[pair_idxs]
                    ] + strides * _STRIDE, probes[pair_idxs]

    def candidates(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, start, probe, cosine) for each passage that is similar to a probe or starts a quotation of it.

        ``words`` holds several concatenated texts, delimited by ``text_offsets``. The output may contain duplicates.
        """
        for pairs in self._pairings(words, text_offsets):
            yield from self._compared(words, text_offsets, *pairs, quoting=False)
        # A quotation that spans two probes or two passages may miss the similarity threshold for both.
        for positions, probes in self._quotations(words):
            text_starts = text_offsets[
                np.searchsorted(text_offsets, positions, side="right") - 1
            ]
            probes, starts = _unpack_pairs(
                np.unique(
                    _pack_sorted_pairs(
                        probes, positions - (positions - text_starts) % _STRIDE
                    )
                )
            )
            rows = np.searchsorted(text_offsets, starts, side="right") - 1
            yield from self._compared(
                words, text_offsets, rows, starts, probes, quoting=True
            )

    def _compared(
        self,
        words: np.ndarray,
        text_offsets: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        probes: np.ndarray,
        quoting: bool,
    ) -> Iterator[tuple[int, int, int, float]]:
        """Score passage-probe pairs and return as `candidates` those that meet the thresholds, or all if ``quoting``."""
        spans = starts[:, None] + np.arange(PASSAGE_WORDS)
        in_bounds = spans < text_offsets[rows + 1, None]
        terms = (
            to_passages(words.take(spans, mode="clip").ravel(), self._space.n_terms)
            * in_bounds
        )
        n_shared = (
            (self._terms[probes, None, :] == terms[:, :, None]).any(axis=1).sum(axis=1)
        )
        should_score = (n_shared >= self._rules.min_shared_terms) | quoting
        rows, starts, probes, terms = (
            column[should_score] for column in (rows, starts, probes, terms)
        )
        vectors = (
            l2_normalize(self._space.embed(passages))
            for passages in (terms, self._terms[probes])
        )
        cosines = np.einsum("ij,ij->i", *vectors)
        is_candidate = (cosines >= self._thresholds[probes]) | quoting
        return zip(
            *(
                column[is_candidate].tolist()
                for column in (rows, starts - text_offsets[rows], probes, cosines)
            )
        )

    def copies(
        self, words: np.ndarray, text_offsets: np.ndarray, texts: Sequence[str]
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the row index and `_LEAK_COLUMNS` values of each exact match in the concatenated ``words``."""
        get_hashed_lines = cache(
            lambda row: {
                line.tobytes()
                for line in hash_normalized_words(texts[row].splitlines())
            }
        )
        prefix_sums = np.append(0, np.cumsum(words))
        for distance in np.unique(np.minimum(self._sizes - 1, 1)):
            for positions, item_idxs in self._by_seed.find(
                hash_word_pairs(words, distance)
            ):
                rows = np.searchsorted(text_offsets, positions, side="right") - 1
                starts = positions - self._seed_places[item_idxs]
                ends = starts + self._sizes[item_idxs]
                is_candidate = (
                    prefix_sums.take(ends, mode="clip")
                    - prefix_sums.take(starts, mode="clip")
                    == self._sums[item_idxs]
                )
                is_candidate &= (starts >= text_offsets[rows]) & (
                    ends <= text_offsets[rows + 1]
                )
                for row, start, end, item_idx in (
                    np.stack([rows, starts, ends, item_idxs]).T[is_candidate].tolist()
                ):
                    item = self._items[item_idx]
                    is_long_enough = len(item.words) >= self._rules.short_item_words
                    if (words[start:end] == item.words).all() and (
                        is_long_enough or item.words.tobytes() in get_hashed_lines(row)
                    ):
                        context = words[
                            start : min(
                                end + PASSAGE_WORDS + len(item.answer),
                                text_offsets[row + 1],
                            )
                        ]
                        yield row, (
                            item.item_id,
                            start - text_offsets[row],
                            1.0,
                            1.0,
                            _contains_phrase(context, item.answer),
                        )

    def check(
        self, words: np.ndarray, start: int, probe: int
    ) -> tuple[int | None, float, bool] | None:
        """Verify the candidate at ``start``. Return (item id, overlap, answered) if it is a leak, otherwise None."""
        (item, offset), rules = self._probes[probe], self._rules
        margin = _margin(len(item.words))
        window_start = max(start - offset - margin, 0)
        window_end = max(start - offset + len(item.words) + margin, 0)
        n_common = lcs_length(
            item.words.tolist(), words[window_start:window_end].tolist()
        )
        overlap = n_common / len(item.words)
        has_min_words = n_common >= min(rules.min_common_words, len(item.words))
        may_quote = rules.min_quoted_words and n_common >= rules.min_quoted_words
        if not (
            may_quote
            or (
                has_min_words
                and overlap >= min(rules.min_overlap, rules.min_overlap_with_answer)
            )
        ):
            return None
        answered = _contains_phrase(
            words[window_start : window_end + len(item.answer)], item.answer
        )
        is_paraphrase = has_min_words and (
            overlap >= rules.min_overlap
            or (answered and overlap >= rules.min_overlap_with_answer)
        )
        is_leak = is_paraphrase or (
            may_quote
            and _has_common_ngram(
                item.words, words[window_start:window_end], rules.min_quoted_words
            )
        )
        return (item.item_id, overlap, answered) if is_leak else None


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    return len(words) >= len(phrase) and bool(
        (sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any()
    )


def _has_common_ngram(left: np.ndarray, right: np.ndarray, ngram_size: int) -> bool:
    ngrams = {ngram.tobytes() for ngram in sliding_window_view(left, ngram_size)}
    return any(
        ngram.tobytes() in ngrams for ngram in sliding_window_view(right, ngram_size)
    )


def _pad_single_word(words: np.ndarray) -> np.ndarray:
    return words if len(words) > 1 else np.repeat(words, 2)


def _margin(size: int | np.ndarray) -> int | np.ndarray:
    """Return how many words a paraphrase may extend beyond either end of an item of ``size`` words."""
    return PASSAGE_WORDS + size // 4


def _pack_sorted_pairs(indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each (index, position) pair into one 64-bit integer and sort in ascending order."""
    return np.sort(indices << 32 | positions)


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _flatten_keys(
    key_groups: Sequence[tuple[np.ndarray, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten (keys, group id) pairs into parallel arrays of keys and group ids."""
    keys = [group_keys for group_keys, _ in key_groups]
    group_ids = np.array([group_id for _, group_id in key_groups], int)
    return np.concatenate([_NO_WORDS, *keys]), np.repeat(
        group_ids, list(map(len, keys))
    )


def _get_word_rarities(words: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return rarity[to_passages(words, len(rarity)).ravel()[: len(words)]]


def _weights(phrases: Sequence[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """Return the rarity of each word in ``phrases``, down-weighting words frequent in them, such as template text."""
    words = np.concatenate([_NO_WORDS, *phrases])
    _, inverse, counts = np.unique(words, return_inverse=True, return_counts=True)
    return _get_word_rarities(words, rarity) - np.log(counts[inverse])


def _select_seed_bigrams(
    phrases: Sequence[np.ndarray], rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and offset of one seed bigram per phrase.

    The bigram least frequent across ``phrases`` is chosen, to avoid template text. Ties go to the rarest words.
    """
    sizes = np.array(list(map(len, phrases)), int)
    words = np.concatenate([_NO_WORDS, *phrases])
    phrase_idxs = np.repeat(np.arange(len(phrases)), sizes)
    rarities = _get_word_rarities(words, rarity)
    positions = np.flatnonzero(phrase_idxs[:-1] == phrase_idxs[1:])
    keys = hash_word_pairs(words, 1)[positions]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.lexsort(
        (
            -rarities[positions] - rarities[positions + 1],
            counts[inverse],
            phrase_idxs[positions],
        )
    )
    seed_idxs = order[np.searchsorted(phrase_idxs[positions], np.arange(len(phrases)))]
    return keys[seed_idxs], positions[seed_idxs] - (np.cumsum(sizes) - sizes)


def _match_sort_key(match: tuple[int, tuple]) -> tuple:
    row, (_, near_word, cosine, overlap, answered) = match
    return row, overlap, answered, cosine, near_word


def _search_batch(batch: pa.RecordBatch, index: _BenchmarkIndex) -> Columns:
    texts = batch["text"].to_pylist()
    hashed_texts = hash_normalized_words(texts)
    words = np.concatenate(hashed_texts)
    text_offsets = np.cumsum([0, *map(len, hashed_texts)])
    matches = list(index.copies(words, text_offsets, texts))
    for row, start, probe, cosine in set(index.candidates(words, text_offsets)):
        if leak := index.check(hashed_texts[row], start, probe):
            item_id, overlap, answered = leak
            matches.append((row, (item_id, start, cosine, overlap, answered)))
    # Keep only the best match per row and item, as the result size decides whether joining it shuffles the texts.
    matches = list(
        {
            (row, leak[0]): (row, leak)
            for row, leak in sorted(matches, key=_match_sort_key)
        }.values()
    )
    columns = {
        name: [leak[column_idx] for _, leak in matches]
        for column_idx, name in enumerate(_LEAK_COLUMNS)
    }
    return {
        "document": batch["document"].take(
            pa.array([row for row, _ in matches], pa.int32())
        ),
        **columns,
    }
