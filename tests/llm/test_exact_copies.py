import hashlib
from collections import defaultdict

import numpy as np
import pytest

from deadhead.llm import queries, queries_sql
from deadhead.llm.digest_index import DigestIndex
from deadhead.llm.exact_copies import (
    Archive,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from deadhead.llm.perfect_hash import NO_SLOT, PerfectHash
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    run_corpus_sql,
    in_order,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

RESULT_COLUMNS = (
    "document.doc_id",
    "digest",
    "archived",
    "keep_id",
    "group_size",
    "kept",
)


def reference_deduplicate(rows, archived):
    def group_ids_by_text(rows):
        groups = defaultdict(list)
        for doc_id, text, *_ in in_order(rows):
            groups[(text or "").encode().lower()].append(doc_id)
        return groups

    archived_ids_by_text = group_ids_by_text(archived)
    for text, ids in group_ids_by_text(rows).items():
        keep_id = archived_ids_by_text.get(text, ids)[-1]
        for position, doc_id in enumerate(ids):
            is_kept = doc_id == keep_id and position == ids.index(doc_id)
            yield doc_id, hashlib.sha256(
                text
            ).digest(), text in archived_ids_by_text, keep_id, len(ids), is_kept


def random_digests(count, seed):
    return np.random.default_rng(seed).integers(0, 2**64, (count, 4), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 33, 50_000])
def test_perfect_hash_is_minimal_compact_and_serializable(count):
    digests = random_digests(count, 1)
    digests[: count // 2, :3] = 0
    serialized = PerfectHash.of(digests).to_bytes()
    perfect_hash = PerfectHash.from_bytes(serialized)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert (
        serialized == PerfectHash.of(digests[::-1]).to_bytes()
        and len(serialized) * 8 < 3.6 * count + 1024
    )
    unknown_key_slots = perfect_hash.slots(random_digests(1000, 2))
    assert unknown_key_slots.max() < max(count, 1) and (
        count < 33 or (unknown_key_slots != NO_SLOT).any()
    )


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.repeat(random_digests(5, 1), 2, axis=0))


ARCHIVED_ROWS = [(n, generate_text(n % 40, 20)) for n in range(50)] + [
    (60, "É"),
    (None, "without an id"),
    *[(61, "twice")] * 2,
]
INCOMING_ROWS = [
    *((100 + n, generate_text(n % 70, 20).upper()) for n in range(20, 140)),
    *((300 + n, generate_text(3 if n % 2 else 99, 20)) for n in range(300)),
    *[
        (700, "é"),
        (701, "WITHOUT an id"),
        (702, "without an id "),
        (None, generate_text(69, 20)),
        (-5, "Twice"),
    ],
    *make_edge_case_rows(),
]


@pytest.mark.together
@pytest.mark.parametrize(
    ("rows", "archived"),
    [
        (INCOMING_ROWS + ARCHIVED_ROWS[30:], ARCHIVED_ROWS),
        (INCOMING_ROWS, []),
        ([], ARCHIVED_ROWS),
    ],
)
def test_duplicate_flags_and_deduplicated_rows_match_brute_force(
    spark, tmp_path, rows, archived
):
    docs = add_conflicting_columns(
        table(spark, rows), "digest", "document", "row", "winner", "kept"
    )
    archive = Archive.indexed(
        table(spark, archived), str(tmp_path / "an index"), slots_per_shard=8
    )
    expected = in_order(reference_deduplicate(rows, archived))
    assert values(mark_exact_duplicates(docs, archive), *RESULT_COLUMNS) == expected
    deduplicated = drop_exact_duplicates(docs, archive)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "document") == [
        (row[0], "document") for row in expected if row[-1]
    ]


def test_ignores_stale_index_entries_and_extends_index_without_reading_archived_text(
    spark, tmp_path
):
    Archive.indexed(
        table(spark, [(1, "kept"), (2, "edited"), (3, "deleted")]),
        str(tmp_path / "first"),
    )
    archive = Archive(
        table(spark, [(1, "kept"), (2, "new words")]),
        DigestIndex.open(spark, str(tmp_path / "first")),
    )
    deduplicated = drop_exact_duplicates(
        table(spark, [(4, "Kept"), (5, "edited"), (6, "deleted"), (7, "DELETED")]),
        archive,
    )
    assert values(deduplicated, "doc_id") == [(5,), (7,)]

    unreadable_docs = archive.docs.selectExpr(
        "doc_id", "string(raise_error('an old text was read')) AS text"
    )
    extended_archive = Archive(unreadable_docs, archive.index).extended(
        deduplicated, str(tmp_path / "second")
    )
    digests = [
        hashlib.sha256(text).digest() for text in (b"kept", b"edited", b"deleted")
    ]
    assert values(extended_archive.index.slots(), "winner.doc_id", "digest") == list(
        zip([1, 5, 7], digests)
    )
    with pytest.raises(FileExistsError):
        Archive.indexed(deduplicated, str(tmp_path / "first"))


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    folder = sample_tables / "sf0.01"
    assert_same_rows(
        queries.exact_copies(spark, folder),
        run_corpus_sql(queries_sql.EXACT_COPIES, folder),
    )
