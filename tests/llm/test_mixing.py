import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from deadhead.llm.mixing import MixPlan, cyclic_weights, named_weights
from deadhead.llm.queries import build_training_mix
from tests.builders import values
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)


def size(text):
    return len((text or "").encode().split())


def exact_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


SOURCES = ["hot"] * 5 + [
    "a",
    "b",
    "B",
    "",
    "é",
    "\N{REPLACEMENT CHARACTER}",
    "😀",
    None,
]
ROWS = [(n, generate_text(n, 5 + n % 40), "en", SOURCES[n % 13]) for n in range(400)]
ROWS += [*make_edge_case_rows(), (800, "", "en", "wordless")]


def test_targets_match_exact_water_filling_and_are_met_within_half_a_document(spark):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += size(text)
    targets = exact_targets(source_sizes)
    allocation_df = build_training_mix(table(spark, ROWS)).allocation()
    rows = allocation_df.collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (row[0], size(row[1])) for row in ROWS
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )
    assert values(
        build_training_mix(table(spark, ROWS[::-1], partitions=1)).allocation()
    ) == values(allocation_df)


def test_mix_repeats_rows_as_allocated_without_python_udfs_or_cross_joins(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = add_conflicting_columns(
        table(spark, ROWS), "plan", "copy", "hot", "slot", "size", "key"
    )
    mix = MixPlan(
        docs,
        named_weights({"hot": 3, "b": 1, None: 1}),
        budget=0.6,
        max_epochs=2.5,
        seed=7,
    )
    mixed_df = mix.documents()
    allocated_copies = Counter()
    for row in mix.allocation().collect():
        allocated_copies[row.doc_id, row.source] += row.copies
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id", "source")) == +allocated_copies
    assert {source for _, source in +allocated_copies} == {"hot", "b", None}
    mixed_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_max_epochs_caps_allocation_when_budget_is_too_large(spark):
    mix = MixPlan(
        table(spark, [(1, "a b c", "en", "x"), (2, "d", "en", "y")]),
        cyclic_weights([1]),
        budget=9,
        max_epochs=2,
    )
    assert values(mix.allocation(), "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 2.0, 2),
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"a": -1})
