"""Format chosen/rejected conversation pairs as preference training examples.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on each side form
its completion, with a loss mask that covers only the assistant's output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.tokens import encode_text, encoded_with_mask
from tripstrata.llm.vocabulary import Vocabulary
from tripstrata.operators.frames import broadcast_if_small, evaluate_once
from tripstrata.sources.workspace import materialize

SIDES = ("chosen", "rejected")
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``turn_start + role + role_end + text + turn_end``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    @property
    def reply_header(self) -> str:
        return self.turn_start + self.trained_role + self.role_end

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.turn_start), turn["role"], F.lit(self.role_end))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.turn_end))

    def render(self, turns: Column) -> Column:
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self.header(turn), self.body(turn))
            ),
            "",
        )


def format_preferences(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build one example per pair from rows of ``pair_id``, ``is_chosen``, ``turn``, ``role`` and ``text``.

    Output columns: ``pair_id``; ``part``; ``shared_turns``; ``prompt``; the completions ``chosen`` and ``rejected``;
    and ``chosen_spans`` and ``rejected_spans``, the end-exclusive code point ranges included in the loss.
    Concatenating the prompt and a completion gives the full rendered conversation. If both completions start with an
    assistant turn, its header moves to the end of the prompt, matching the generation prompt at inference time.
    Identical conversations produce two empty completions.

    No task collects more than ``turns_per_row`` turn numbers of a pair. Longer pairs are split across multiple rows,
    whose prompts and completions should be concatenated in ``part`` order.

    Rows are deduplicated, and distinct rows with the same turn number are ordered by role and text. A null text is
    treated as empty and a null role as ``missing_role``. Null or negative turn numbers sort before 0, and a null
    ``pair_id`` is a valid key. Rows with a null ``is_chosen`` belong to both sides. Text is never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    normalized_df = turns_df.select(
        "pair_id",
        "is_chosen",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_row).alias("part"),
        "turn",
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts_df = _collect_conversation_turns(normalized_df).join(
        _find_early_divergences(normalized_df),
        F.expr("pair_id <=> forked_pair"),
        "left",
    )
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)), False
    )
    prefix_length = (
        F.when(F.expr("part > fork"), 0)
        .otherwise(F.array_position(turn_matches, False) - 1)
        .cast("int")
    )
    completions = {
        side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in SIDES
    }
    split_df = parts_df.withColumn(
        "shared_turns", evaluate_once(prefix_length)
    ).withColumns(
        {"prompt": F.slice("chosen", 1, F.col("shared_turns")), **completions}
    )

    starts_with_reply = [
        F.get(side, 0)["role"].eqNullSafe(template.trained_role) for side in SIDES
    ]
    add_generation_prompt = (
        starts_with_reply[0]
        & starts_with_reply[1]
        & F.expr("(part > fork) IS NOT true")
    )
    header = F.when(add_generation_prompt, template.reply_header).otherwise("")
    return split_df.select(
        "pair_id",
        "part",
        "shared_turns",
        F.concat(template.render(F.col("prompt")), header).alias("prompt"),
        *(
            F.substr(template.render(F.col(side)), F.length(header) + 1).alias(side)
            for side in SIDES
        ),
        *(
            _get_loss_spans(F.col(side), template, -F.length(header)).alias(
                f"{side}_spans"
            )
            for side in SIDES
        ),
    )


def with_token_masks(examples_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prompt_ids``, plus ``{side}_ids`` and ``{side}_mask`` (true for tokens in the loss) per completion."""
    columns = {"prompt_ids": encode_text(F.col("prompt"), vocabulary)}
    for side in SIDES:
        tokens = encoded_with_mask(F.col(side), F.col(f"{side}_spans"), vocabulary)
        columns |= {f"{side}_ids": tokens["ids"], f"{side}_mask": tokens["mask"]}
    return examples_df.withColumns(columns)


def _get_loss_spans(
    turns: Column, template: ChatTemplate, start_offset: Column
) -> Column:
    """Return the span of each ``trained_role`` turn's text and end marker, with the first turn at ``start_offset``."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(template.header(turn))
        end = start + F.length(template.body(turn))
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    return F.aggregate(
        turns,
        F.struct(
            start_offset.alias("end"), F.array().cast(_SPANS_SCHEMA).alias("spans")
        ),
        accumulate_spans,
    )["spans"]


def _collect_conversation_turns(turns_df: DataFrame) -> DataFrame:
    """Collect the sorted, deduplicated turns of both conversations for each ``pair_id`` and ``part``."""
    turn = F.struct("turn", "role", "text")
    conditions = {
        "chosen": "is_chosen IS NOT false",
        "rejected": "is_chosen IS NOT true",
    }
    aggregations = (
        F.sort_array(F.collect_set(F.when(F.expr(condition), turn))).alias(side)
        for side, condition in conditions.items()
    )
    return turns_df.groupBy("pair_id", "part").agg(*aggregations)


def _find_early_divergences(turns_df: DataFrame) -> DataFrame:
    """Return the first part where the conversations differ, for the few pairs that diverge before their last part."""
    hashed_turns_df = _collect_conversation_turns(
        turns_df.withColumn("text", F.unhex(F.md5("text")))
    )
    divergences_df = hashed_turns_df.groupBy(F.col("pair_id").alias("forked_pair")).agg(
        F.expr("min(part) FILTER (WHERE chosen != rejected) AS fork"),
        F.max("part").alias("last"),
    )
    return broadcast_if_small(
        materialize(divergences_df.where("fork < last").drop("last"), "forks")
    )
