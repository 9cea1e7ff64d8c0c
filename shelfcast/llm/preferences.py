"""Formatting of chosen/rejected conversation pairs for preference training.

The two conversations are compared in Spark with one row per turn, so neither a very long conversation nor
one that appears in many pairs has to fit in a single task. Python is only used to render and tokenize.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.batches import (
    to_list_array,
    map_batches,
    lengths_to_offsets,
    broadcast_model,
    runs,
)
from shelfcast.llm.byte_bpe import CachedEncoder
from shelfcast.llm.tables import Store, scratch_tables, materialize_result
from shelfcast.llm.tokenizer_files import BYTE_BPE_FILE, read_tokenizer
from shelfcast.operators.ranking import add_row_numbers

TURNS_PER_ROW = 1_024
UNKNOWN_ROLE = "unknown"
_PAIR_KEY = ["pair_id", "part", "n_prompt_turns"]
_RENDERED_SCHEMA = (
    "prompt string, chosen string, rejected string, prompt_ids array<int>, "
    "chosen_ids array<int>, chosen_mask array<boolean>, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``header``, its text and ``end_of_turn``. Only ``trained_roles`` contribute to the loss."""

    header: str = "<|{role}|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_roles: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()


def format_preferences(
    turns: DataFrame,
    pairs: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tokenizer_file: str = BYTE_BPE_FILE,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each pair's common prefix of turns as the prompt, and the remaining turns as two completions.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``pairs`` has ``pair_id``, ``chosen_id`` and
    ``rejected_id``. Returns ``pair_id``, ``part``, ``n_prompt_turns``, the texts ``prompt``, ``chosen`` and
    ``rejected``, their token ids, and a loss mask for each completion. The mask is true for the text and end marker
    of a trained role, and false for headers and other roles. The prompt is never trained on. Special tokens that
    appear literally in a message are tokenized as plain text, so a message cannot inject an end-of-turn token.

    Turns are sorted by ``turn`` and compared by role and text, so the turn numbers need not match. Ties are broken by
    role and text, null turn numbers sort last, and duplicate rows are dropped. A null role becomes "unknown" and a null
    text becomes empty. A null or unmatched conversation id is treated as an empty conversation. Identical conversations
    have empty completions. Every row of ``pairs`` produces a row with ``part`` 0; pairs longer than ``turns_per_row``
    turns are split into additional parts, which should be concatenated column by column. Other columns are ignored.
    """
    spark = turns.sparkSession
    with scratch_tables(spark, "preferences") as store:
        pairs = pairs.select("pair_id", "chosen_id", "rejected_id")
        pairs = store(pairs.withColumn("pair", F.monotonically_increasing_id()))
        aligned = store(_align_messages(store(_index_messages(turns, store)), pairs))
        parts = materialize_result(
            _split_at_divergence(aligned, pairs, turns_per_row, store),
            "preference-pairs",
        )

    tokenizer_bytes = read_tokenizer(tokenizer_file)
    end_of_turn_ids = np.array(
        Tokenizer.from_buffer(tokenizer_bytes)
        .encode(template.end_of_turn, add_special_tokens=False)
        .ids
    )
    get_encoder = broadcast_model(
        spark, tokenizer_bytes, partial(CachedEncoder, special_tokens_as_text=True)
    )

    def render_batch(batch: pa.RecordBatch) -> Sequence:
        (
            (prompt, prompt_ids, _),
            (chosen, *chosen_tokens),
            (rejected, *rejected_tokens),
        ) = (
            _render_conversations(batch[name], template, get_encoder(), end_of_turn_ids)
            for name in ("prompt", "chosen", "rejected")
        )
        return (
            *batch.select(_PAIR_KEY).columns,
            prompt,
            chosen,
            rejected,
            prompt_ids,
            *chosen_tokens,
            *rejected_tokens,
        )

    return map_batches(
        parts,
        render_batch,
        f"{parts.select(_PAIR_KEY).schema.toDDL()}, {_RENDERED_SCHEMA}",
    )


def _index_messages(turns: DataFrame, store: Store) -> DataFrame:
    """Assign each ``message`` a contiguous, zero-based index (``place``) within its conversation."""
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    messages = turns.select(
        "conv_id",
        "turn",
        F.struct(role.alias("role"), text.alias("text")).alias("message"),
    )
    numbered = add_row_numbers(
        messages.distinct(), ["conv_id", F.asc_nulls_last("turn"), "message"]
    )
    numbered = store(numbered.select("conv_id", "position", "message"))
    start_positions = store(
        numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    return numbered.join(start_positions, "conv_id").selectExpr(
        "conv_id", "position - first AS place", "message"
    )


def _align_messages(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align each pair's ``chosen`` and ``rejected`` messages by turn index, padding the shorter side with nulls."""
    sides = pairs.select(
        "pair",
        F.posexplode(F.array("chosen_id", "rejected_id")).alias("side", "conv_id"),
    )
    chosen, rejected = (
        F.max(F.when(F.col("side") == side, F.col("message"))) for side in (0, 1)
    )
    grouped_by_turn = sides.join(messages, "conv_id").groupBy("pair", "place")
    return grouped_by_turn.agg(chosen.alias("chosen"), rejected.alias("rejected"))


def _split_at_divergence(
    aligned: DataFrame, pairs: DataFrame, turns_per_row: int, store: Store
) -> DataFrame:
    """Split each pair at its first differing turn into a shared ``prompt`` and ``chosen``/``rejected`` completions."""
    turn_index = F.col("place")
    first_difference = F.min(
        F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), turn_index)
    )
    prompt_lengths = aligned.groupBy("pair").agg(
        F.coalesce(first_difference, F.max(turn_index) + 1).alias("n_prompt_turns")
    )
    prompt_lengths = store(
        pairs.select("pair", "pair_id")
        .join(prompt_lengths, "pair", "left")
        .fillna(0, "n_prompt_turns")
    )
    is_prompt = turn_index < F.col("n_prompt_turns")

    def collect_sorted_messages(side: str, condition: Column) -> Column:
        indexed_message = F.when(
            condition & F.col(side).isNotNull(),
            F.struct(turn_index, F.col(side).alias("message")),
        )
        return F.sort_array(F.collect_list(indexed_message))["message"]

    return (
        prompt_lengths.join(aligned, "pair")
        # Add a placeholder row so that pairs with both conversations missing are not dropped.
        .unionByName(
            prompt_lengths.withColumn("place", F.lit(0)), allowMissingColumns=True
        )
        .withColumn("part", F.floor(turn_index / turns_per_row))
        .groupBy("pair", *_PAIR_KEY)
        .agg(
            collect_sorted_messages("chosen", is_prompt).alias("prompt"),
            collect_sorted_messages("chosen", ~is_prompt).alias("chosen"),
            collect_sorted_messages("rejected", ~is_prompt).alias("rejected"),
        )
    )


def _render_conversations(
    conversations: pa.ListArray,
    template: ChatTemplate,
    encoder: CachedEncoder,
    end_of_turn_ids: np.ndarray,
) -> tuple[pa.Array, pa.ListArray, pa.ListArray]:
    """Return the rendered text, token ids and loss mask of each conversation. No token spans a mask boundary."""
    roles, texts = conversations.flatten().flatten()
    headers = pa.array(
        [template.header.format(role=role) for role in roles.to_pylist()], texts.type
    )
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    rendered = pc.binary_join_element_wise(headers, texts, template.end_of_turn, "")

    encoded = zip(
        runs(*encoder.encode(headers)), runs(*encoder.encode(texts)), strict=True
    )
    segments = [
        segment
        for header, body in encoded
        for segment in (header, np.append(body, end_of_turn_ids))
    ]
    segment_mask = [
        flag
        for role in roles.to_pylist()
        for flag in (False, role in template.trained_roles)
    ]
    lengths = np.array([len(segment) for segment in segments], np.int64)
    token_offsets = lengths_to_offsets(lengths)[2 * turn_offsets]
    token_ids = np.concatenate([[], *segments]).astype(np.int32)
    return (
        pc.binary_join(to_list_array(rendered, turn_offsets), ""),
        to_list_array(token_ids, token_offsets),
        to_list_array(np.repeat(np.array(segment_mask, bool), lengths), token_offsets),
    )
