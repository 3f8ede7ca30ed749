"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict

import pytest

from tests.llm.support import documents
from tests.support import get_physical_plan, collect_sorted_rows
from tripstrata.llm import mixing, pivotal, queries
from tripstrata.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tripstrata.llm.pivotal import pivotal_sample
from tripstrata.operators.frames import create_local_df
from tripstrata.sources.workspace import materialize


@pytest.mark.parametrize(
    ("sizes", "recipe", "expected"),
    [
        # Z sorts before a. Z and null (both weight 5) are capped at twice their size; the other 1190 words split 2:1.
        (
            {"Z": 20, "a": 400, "é": 410, None: 30},
            queries.TRAINING_MIX,
            [60, 40, 1190 * 2 / 3, 1190 / 3],
        ),
        # The second source reaches its cap only after the first source's excess is redistributed.
        ({"a": 10, "b": 130, "c": 200}, queries.TRAINING_MIX, [20, 260, 230]),
        ({"a": 0, "b": 10}, queries.TRAINING_MIX, [0, 15]),
        (
            {"a": 10, "b": 30, None: 60},
            MixConfig({"a": 3, None: 1}, volume=0.5),
            [40, 10, 0],
        ),
        ({"a": 10, "b": 30}, MixConfig([1], volume=5), [10, 30]),
    ],
)
def test_computes_source_targets(spark, sizes, recipe, expected):
    sources = create_local_df(spark, sizes.items(), "source string, source_size bigint")
    targets = collect_sorted_rows(
        compute_source_targets(sources, recipe), "source", "target"
    )
    assert [target for _, target in targets] == pytest.approx(expected)


def test_pivotal_sampling_preserves_inclusion_probabilities_and_group_totals(spark):
    items = spark.range(60_000).selectExpr(
        "id DIV 600 AS group",
        "xxhash64(id) AS ticket",
        "1 + id % 3 * 7 AS size",
        "id % 2 AS kind",
    )
    items = items.selectExpr(
        "*", "600 AS group_items", "size * if(kind = 0, 0.15d, 0.7d) AS mass"
    )
    sampled = collect_sorted_rows(
        items.join(pivotal_sample(items, 600, fan_in=5), ["group", "ticket"]),
        "group",
        "kind",
        "size",
    )

    observed_rates = {
        key: count / 10_000
        for key, count in Counter(row[1:] for row in sampled).items()
    }
    expected_rates = {
        (kind, size): (0.15, 0.7)[kind] for kind in (0, 1) for size in (1, 8, 15)
    }
    assert observed_rates == pytest.approx(expected_rates, abs=0.015)
    words_by_group = Counter()
    for group, _, size in sampled:
        words_by_group[group] += size
    assert (
        max(abs(words_by_group[group] - 100 * 24 * 0.85) for group in range(100))
        <= 15 / 2
    )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows = [
        (
            n,
            "w\x0b" * (1 + n * n % 37),
            "hot" if n % 3 else [None, "a", "b", "c"][n % 4],
        )
        for n in range(900)
    ]
    docs = documents(spark, rows)
    config = MixConfig((5, 2, 1), volume=1.5, max_repeats=2, fan_in=16)
    plan = collect_sorted_rows(plan_mix(docs, config))
    assert plan == collect_sorted_rows(plan_mix(docs.repartition(7, "source"), config))
    assert [row[:2] for row in plan] == [(n, 1 + n * n % 37) for n in range(900)]

    by_source = defaultdict(list)
    for _, size, source_size, target, sampled_words, _, copies in plan:
        assert sampled_words == copies * size
        assert abs(copies - target / source_size) < 1
        by_source[source_size, target].append((size, sampled_words))
    assert sum(target for _, target in by_source) == pytest.approx(
        1.5 * sum(row[1] for row in plan)
    )
    for (source_size, target), source_rows in by_source.items():
        assert sum(size for size, _ in source_rows) == source_size
        assert (
            abs(sum(sampled_words for _, sampled_words in source_rows) - target)
            <= 37 / 2
        )


def test_upsamples_edge_case_rows_preserving_schema_without_python_udfs(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    for module in (mixing, pivotal):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    non_blank = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (None, "d\xa0e", None),
        (2, "word " * 200_000, "y"),
    ]
    docs = documents(spark, [*non_blank, (3, None, "x"), (4, " \n", "z")])
    mixed = mix_sources(docs, MixConfig([1], volume=2, max_repeats=2))
    assert mixed.dtypes == docs.dtypes
    assert collect_sorted_rows(mixed) == collect_sorted_rows(
        documents(spark, non_blank * 2)
    )
    assert not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(mixed)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_mix_output_matches_planned_copy_counts(spark):
    docs = documents(
        spark, [(n // 2, "w " * (1 + n // 2 % 5), "ab"[n // 2 % 2]) for n in range(120)]
    )
    planned = Counter()
    for doc_id, copies in collect_sorted_rows(
        plan_mix(docs, MixConfig([3, 1], 0.6)), "doc_id", "copies"
    ):
        planned[doc_id] += copies
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                mix_sources(docs, MixConfig([3, 1], 0.6)), "doc_id"
            )
        )
        == planned
    )
    assert set(planned.values()) == {0, 2}


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), queries.TRAINING_MIX).count() == 0
