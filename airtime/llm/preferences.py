"""Format pairs of chosen and rejected conversations for preference training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import list_lengths, make_list_array, slices_by_size
from airtime.llm.documents import broadcast_model, text
from airtime.llm.expressions import let
from airtime.llm.tokenizer import Tokenizer
from airtime.operators.joins import is_small, salted_join
from airtime.sources.scratch import materialize, short_lived_shuffles

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``header`` with the role filled in, then the text, then an end-of-turn marker.

    The marker is rendered as ``end_of_turn`` and encoded as the tokenizer's EOS id, which no text can produce. Loss is
    computed on the text and marker of ``trained_role`` turns.
    """

    header: str = "<|%s|>\n"
    end_of_turn: str = "</s>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 256,
) -> DataFrame:
    """Render each pair's common prefix as the prompt, and the remaining turns of each side as its completion.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal if all four match. The output has
    ``conv_id`` and ``part``; the text, ``_turns`` and ``_ids`` for each of ``prompt``, ``chosen`` and ``rejected``;
    each completion's ``_mask``, which is 1 on tokens that contribute to the loss; and ``usable``, which is true if both
    completions have such tokens. A pair is normally one row, with part 0. A pair with more than ``part_turns`` turns is
    split into parts of about that size, to be concatenated in order, so no task holds all of a very long conversation.
    Only these pairs are summarised up front. If their summaries can be broadcast, texts are shuffled only once.

    Rows are deduplicated. Different messages with the same turn number are ordered by hash, and null turn numbers sort
    first. Null text is treated as empty, a null role as the template's ``missing_role``, and null ids as one
    conversation. Identical sides give empty completions, and a missing side gives an empty prompt; neither is usable.
    Other columns are ignored. Empty inputs give empty output.
    """
    turns = _prepare_turns(chosen, "chosen", template).union(
        _prepare_turns(rejected, "rejected", template)
    )
    joined = _join_on_pair(
        turns, _summarise_long_pairs(turns, template, part_turns), "left"
    )
    # Map each turn number and its tie-breaking hash to a continuous position, then bucket into equal-width parts.
    position = (
        F.coalesce(F.col("turn").cast("double") - F.col("first_turn") + 1, F.lit(0))
        + F.col("tie") / 2.0**64
        + 0.5
    )
    part = F.when(
        F.col("size") > part_turns, F.floor(position * F.col("most_tied") / part_turns)
    ).otherwise(0)
    message = F.struct(_turn_sort_key().alias("place"), "role", "text").alias("message")
    parts = joined.groupBy("conv_id", part.alias("part"), "fork", "usable").agg(
        F.sort_array(F.collect_set(F.struct(message, "side"))).alias("turns"),
        F.max(F.col("opening").isNull() | (_turn_sort_key() == F.col("opening"))).alias(
            "opens"
        ),
    )
    return _render_parts(
        _split_prompt_and_completions(parts, template), tokenizer, template
    )


def _turn_sort_key() -> Column:
    return F.struct("turn", "tie")


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    """Normalize one side's turns and add ``side``, the non-null join key ``pair`` and a tie-breaking hash."""
    role = F.coalesce(F.make_valid_utf8("role"), F.lit(template.missing_role)).alias(
        "role"
    )
    turns = conversations.select(
        "conv_id",
        F.col("turn").cast("long"),
        role,
        F.make_valid_utf8(text()).alias("text"),
    )
    return turns.withColumns(
        {
            "side": F.lit(side),
            "pair": F.struct("conv_id"),
            "tie": F.xxhash64("role", "text"),
        }
    )


def _join_on_pair(turns: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Join on ``pair``, using a broadcast join if ``pairs`` is small and a salted join otherwise.

    Turns are deduplicated before the salted join because duplicates would all get the same salt.
    """
    if is_small(pairs):
        return turns.join(F.broadcast(pairs), "pair", how)
    return salted_join(turns.distinct(), pairs, ["pair"], _turn_sort_key(), how)


def _summarise_long_pairs(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Summarise the pairs with more than ``part_turns`` rows, which may not fit in one part."""
    with short_lived_shuffles(turns.sparkSession):
        long_pairs = materialize(
            turns.groupBy("pair")
            .count()
            .filter(F.col("count") > part_turns)
            .select("pair")
        )
        return materialize(
            _summarise_pairs(
                _join_on_pair(turns.drop("text"), long_pairs, "inner"), template
            )
        )


def _summarise_pairs(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each pair's size, first turn, ``usable`` flag and ``fork``, the first turn missing from one side."""
    side_flags = (F.max(F.col("side") == side).alias(side) for side in _SIDES)
    distinct_turns = turns.groupBy("pair", "turn", "tie", "role").agg(*side_flags)
    is_trained = F.col("role") == template.trained_role
    turn_stats = distinct_turns.groupBy("pair", "turn").agg(
        F.count("*").alias("tied"),
        F.min(_turn_sort_key()).alias("opening"),
        F.min(F.when(F.col("chosen") != F.col("rejected"), _turn_sort_key())).alias(
            "fork"
        ),
        *(
            F.max(F.when(F.col(side) & is_trained, _turn_sort_key())).alias(
                f"last_{side}"
            )
            for side in _SIDES
        ),
    )
    return turn_stats.groupBy("pair").agg(
        F.sum("tied").alias("size"),
        F.max("tied").alias("most_tied"),
        F.min("turn").alias("first_turn"),
        F.min("opening").alias("opening"),
        F.min("fork").alias("fork"),
        F.expr(
            "(max(last_chosen) >= min(fork) AND max(last_rejected) >= min(fork)) IS TRUE"
        ).alias("usable"),
    )


def _merge_sides(entries: Column) -> Column:
    """Deduplicate the sorted entries by message, flagging the sides that contain each message."""

    def flag_sides(entry: Column, i: Column) -> Column:
        equals_prev, equals_next = (
            F.get(entries, i + step).message.eqNullSafe(entry.message)
            for step in (-1, 1)
        )
        is_chosen = entry.side == "chosen"
        return F.when(
            ~equals_prev,
            entry.message.withField("chosen", is_chosen).withField(
                "rejected", ~is_chosen | equals_next
            ),
        )

    return F.array_compact(F.transform(entries, flag_sides))


def _split_prompt_and_completions(
    parts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Assign each turn to the prompt or the completions. A pair without a summary is fully contained in one row."""

    def assign_turn(turn: Column, fork: Column) -> Column:
        in_prompt = fork.isNull() | (turn.place < fork)
        side_flags = ((turn[side] & ~in_prompt).alias(side) for side in _SIDES)
        return F.struct(
            turn.role.alias("role"),
            turn.text.alias("text"),
            in_prompt.alias("prompt"),
            *side_flags,
        )

    def split_turns(turns: Column) -> Column:
        first_unmatched = F.get(
            F.filter(turns, lambda turn: turn.chosen != turn.rejected), 0
        ).place
        return let(
            F.coalesce("fork", first_unmatched),
            lambda fork: F.transform(turns, lambda turn: assign_turn(turn, fork)),
        )

    def has_loss_tokens(side: str) -> Column:
        return F.exists(
            "turns", lambda turn: turn[side] & (turn.role == template.trained_role)
        )

    usable = F.coalesce(
        "usable", has_loss_tokens("chosen") & has_loss_tokens("rejected")
    )
    return parts.withColumn(
        "turns", let(let(F.col("turns"), _merge_sides), split_turns)
    ).withColumn("usable", usable)


def _render_parts(
    parts: DataFrame, tokenizer: Tokenizer, template: ChatTemplate
) -> DataFrame:
    tokenizer_broadcast = broadcast_model(parts.sparkSession, tokenizer)

    @F.arrow_udf("array<array<int>>")
    def encode_texts(text_lists: pa.Array) -> pa.Array:
        texts = text_lists.flatten()
        ids = [
            tokenizer_broadcast.value.encode(texts[rows], continued=True)
            for rows in slices_by_size(texts)
        ]
        return make_list_array(pa.concat_arrays(ids), list_lengths(text_lists))

    def format_header(turn: Column) -> Column:
        return F.format_string(template.header, turn.role)

    def render_turn(turn: Column, i: Column) -> Column:
        header_ids = F.col("headers")[i]
        body_ids = F.array_append(F.col("contents")[i], tokenizer.end_id)
        weight = (turn.role == template.trained_role).cast("byte")
        mask = F.concat(
            F.array_repeat(F.lit(0).cast("byte"), F.size(header_ids)),
            F.array_repeat(weight, F.size(body_ids)),
        )
        turn_text = F.concat(
            format_header(turn), turn.text, F.lit(template.end_of_turn)
        )
        return (
            turn.withField("text", turn_text)
            .withField("ids", F.concat(header_ids, body_ids))
            .withField("mask", mask)
        )

    def build_columns(name: str) -> list[Column]:
        section_turns = F.filter("turns", lambda turn: turn[name])
        add_bos = F.col("opens") & F.lit(name == "prompt")
        ids = F.concat(
            F.array_repeat(F.lit(tokenizer.begin_id), add_bos.cast("int")),
            F.flatten(section_turns.ids),
        )
        masks = (
            [F.flatten(section_turns.mask).alias(f"{name}_mask")]
            if name in _SIDES
            else []
        )
        section_text = F.array_join(section_turns.text, "").alias(name)
        return [
            section_text,
            F.size(section_turns).alias(f"{name}_turns"),
            ids.alias(f"{name}_ids"),
            *masks,
        ]

    token_columns = {
        "headers": encode_texts(F.transform("turns", format_header)),
        "contents": encode_texts("turns.text"),
    }
    rendered = parts.withColumns(token_columns).withColumn(
        "turns", F.transform("turns", render_turn)
    )
    return rendered.select(
        "conv_id",
        "part",
        *build_columns("prompt"),
        *build_columns("chosen"),
        *build_columns("rejected"),
        "usable",
    )
