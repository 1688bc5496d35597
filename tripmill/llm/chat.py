"""Convert chat logs to training text using only built-in Spark functions.

Services often log the full history again with every reply, which would overrepresent early turns
in training. A rolling hash after every turn identifies conversations that are a prefix of a
longer one. An anti-join drops those, and only the rest are rendered.

Only digests are shuffled before rendering. No step collects a whole conversation, so they can be very large.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    md5,
    replace,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tripmill.llm.ranking import rank_rows, with_preceding_totals
from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import materialize

# The two 64-bit halves of a rolling hash.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: `opening`, role, `separator`, text and `closing`. Defaults to ChatML.

    `control` is the special-token prefix. It is replaced with `escaped` in roles and texts so that
    they cannot inject a turn. Turns with `trained_role` are the training targets.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    control: str = "<|"
    escaped: str = "<\\|"
    trained_role: str = "assistant"


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Fill null roles and texts, and add `message` as the sort and deduplication key within a `conversation`."""
    role = coalesce(col("role").cast("string"), lit("unknown")).alias("role")
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    digest = unhex(md5(concat_ws(":", length(role), role, text))).alias("digest")
    message_key = struct(isnull("turn").alias("unnumbered"), "turn", digest).alias(
        "message"
    )
    return turns.select(
        struct("conv_id").alias("conversation"), message_key, role, text
    )


def _rank_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, range-partition them into balanced `block`s, and `rank` them per conversation."""
    message_keys = materialize(messages.select("conversation", "message").distinct())
    message_keys = message_keys.repartitionByRange(
        "conversation", "message"
    ).withColumn("block", spark_partition_id())
    return materialize(
        rank_rows(materialize(message_keys), ["conversation"], "block", ["message"])
    )


def _drop_prefix_conversations(ranked: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations, using a rolling hash of each turn's rank and digest."""
    turn_hashes = {
        half: xxhash64(lit(half), "rank", "message.digest") for half in _HASH_HALVES
    }
    prefixes = with_preceding_totals(
        ranked,
        ["conversation"],
        "block",
        ["rank"],
        turn_hashes,
        bit_xor,
        Column.bitwiseXOR,
    )
    prefix_hashes = prefixes.select(
        col("rank").alias("n_turns"), *_HASH_HALVES
    ).distinct()
    hash_aggs = (
        bit_xor(turn_hash).alias(half) for half, turn_hash in turn_hashes.items()
    )
    conversation_hashes = ranked.groupBy("conversation").agg(
        count("*").alias("n_turns"), *hash_aggs
    )
    min_conv_id = F.min("conversation.conv_id").alias("conv_id")
    deduplicated = conversation_hashes.groupBy(prefix_hashes.columns).agg(
        min_conv_id, count("*").alias("copies")
    )
    return deduplicated.join(prefix_hashes, prefix_hashes.columns, "left_anti").select(
        "conv_id", "n_turns", "copies"
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `copies` for the conversations that `format_conversations` renders."""
    return _drop_prefix_conversations(_rank_messages(_normalize_turns(turns)))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def escape(text: Column) -> Column:
        return replace(text, lit(template.control), lit(template.escaped))

    def render(message: Column) -> Column:
        role = escape(message["role"])
        text = escape(message["text"])
        return struct(
            concat(lit(template.opening), role, lit(template.separator)).alias("head"),
            concat(text, lit(template.closing)).alias("body"),
            (message["role"] == template.trained_role).alias("trained"),
        )

    return transform(messages, render)


def _loss_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["reached"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("reached"),
            when(turn["trained"], appended).otherwise(acc["spans"]).alias("spans"),
        )

    initial = struct(lit(0), array()).cast(
        "struct<reached: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(rendered, initial, accumulate_spans, lambda acc: acc["spans"])


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Render the conversations in `turns` (`conv_id`, `turn`, `role`, `text`) that are not a prefix of another.

    Conversations are compared by their roles and texts in turn order; the turn numbers themselves
    do not matter. Duplicates keep the smallest `conv_id` and are counted in `copies`. Each output
    row is a zero-based `part` of up to `turns_per_part` turns, so only very long conversations span
    several rows, and no turn is truncated. `n_turns` is the total across parts. `trained_spans` holds
    the end-exclusive code point ranges of `text` to compute loss on, including closing markers.

    A null role becomes `unknown` and null text becomes empty. Long texts are not truncated. Null
    turn numbers sort last, and turns with a null `conv_id` form one conversation. Duplicate rows
    count once. Distinct turns with the same number are all kept, ordered by digest. Other columns
    are ignored. Empty input produces an empty result.
    """
    messages = _normalize_turns(turns)
    ranked = _rank_messages(messages)
    maximal_conversations = materialize(
        _drop_prefix_conversations(ranked).withColumn("conversation", struct("conv_id"))
    )
    overflow_turns = ranked.select(
        "conversation", "message", expr(f"int(rank div {turns_per_part}) AS part")
    )
    overflow_turns = materialize(overflow_turns.filter(col("part") > 0))

    messages = messages.join(
        broadcast_if_small(overflow_turns), ["conversation", "message"], "left"
    )
    message_key = col("message").withField("digest", F.hex("message.digest"))
    sorted_messages = sort_array(collect_set(struct(message_key, "role", "text")))
    parts = (
        messages.fillna({"part": 0})
        .groupBy("conversation", "part")
        .agg(sorted_messages.alias("messages"))
    )
    last_part = expr(f"int((n_turns - 1) div {turns_per_part})")
    output_parts = maximal_conversations.withColumn(
        "part", explode(sequence(lit(0), last_part))
    )
    parts = parts.join(output_parts, ["conversation", "part"])
    parts = parts.withColumn("rendered", _render_messages(col("messages"), template))
    text = array_join(
        transform("rendered", lambda turn: concat(turn["head"], turn["body"])), ""
    )
    spans = _loss_spans(col("rendered"))
    return parts.select(
        "conv_id",
        "part",
        "n_turns",
        "copies",
        text.alias("text"),
        spans.alias("trained_spans"),
    )
