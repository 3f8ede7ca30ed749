"""Mix sources to target weights by choosing an integer number of copies of each document.

Each source is assigned a target word count. All of its documents have the same expected number of copies: the target
divided by the source size. The integer part is always emitted and the fractional part is allocated by pivotal
sampling, so the actual word count tracks the target instead of matching it only in expectation. The implementation
uses only DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.pivotal import pivotal_sample
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.running import with_global_row_number
from tripstrata.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source name to weight, where omitted sources get 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total budget is ``volume`` times the corpus word
    count and is split across sources by weight. Each source is capped at ``max_repeats`` times its own word count,
    and any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 1
    seed: int = 0
    fan_in: int = 128


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies to sample for each row of ``docs``.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``. Sizes are word
    counts, and ``taken`` is ``size`` times ``copies``. Each source's sampled word count is within half a document of
    its ``target``. The plan depends only on the rows and the config, not on partitioning.

    Only ``doc_id``, ``source`` and ``text`` are read. Null is a valid source or id. Null texts and texts without words
    are never sampled. Duplicate rows all count towards sizes and are sampled together as one document. Long texts are
    never truncated. A source without words still occupies its position in the weight sequence. Empty input returns
    no rows.
    """
    word_counts = _with_word_counts(docs, config)
    plan = _with_copy_counts(word_counts, word_counts, config)
    sampled_words = F.expr("size * copies AS taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, with all columns, repeated as many times as ``plan_mix`` specifies."""
    rows = docs.where(F.col("text").rlike(WORD_PATTERN)).select(
        "source", _sampling_hash(config), F.struct("*").alias("document")
    )
    plan = _with_copy_counts(
        rows.withColumn("has_words", F.lit(True)),
        _with_word_counts(docs, config),
        config,
    )
    return plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``place``, ``weight`` and ``target`` to ``sources``, which has one ``source_size`` row per ``source``."""
    numbered = with_global_row_number(
        sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"]
    )
    weighted = materialize(
        numbered.drop("unnamed").withColumn("weight", _source_weight(config.weights)),
        "sources",
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_repeats)

    # Water-filling: raise the level (words per unit of weight) until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum(F.col("source_size")) * config.volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return weighted.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none below 0")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "source", "text").alias("ticket")


def _with_word_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    word_counts = materialize(
        docs.select("doc_id", "source", word_count, _sampling_hash(config)), "sizes"
    )
    return word_counts.withColumn("has_words", F.expr("size > 0"))


def _with_copy_counts(
    rows: DataFrame, word_counts: DataFrame, config: MixConfig
) -> DataFrame:
    """Add per-source statistics and ``copies`` to ``rows``, which must have ``source``, ``ticket``, ``has_words``."""
    source_sizes = word_counts.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.expr("count(*) AS group_items")
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = compute_source_targets(source_sizes, config).withColumn(
        "due", expected_copies
    )
    sources = broadcast_if_small(
        targets.withColumnsRenamed({"source": "name", "place": "group"})
    )
    join_condition = F.expr("source <=> name")

    items = (
        word_counts.where("has_words")
        .groupBy("source", "ticket")
        .agg(F.sum("size").alias("size"))
    )
    fractional = (
        items.join(sources, join_condition)
        .withColumn("mass", F.expr("due % 1 * size"))
        .where("mass > 0")
    )
    (max_group_size,) = targets.agg(F.max("group_items")).first()
    extra_copies = materialize(
        pivotal_sample(fractional, max_group_size or 0, config.fan_in).withColumn(
            "extra", F.lit(1)
        ),
        "extra",
    )

    plan = rows.join(sources, join_condition).join(
        broadcast_if_small(extra_copies), ["group", "ticket"], "left"
    )
    return plan.withColumn(
        "copies", F.expr("if(has_words, int(due) + coalesce(extra, 0), 0)")
    )
