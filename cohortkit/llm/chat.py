"""Deduplicate chat logs and render them as training text.

A service that logs the full history with every request stores each conversation many times, as
increasingly long snapshots. A rolling hash over turns identifies snapshots that are a prefix of
another conversation, and an anti-join keeps the maximal ones. That step shuffles only hashes; text
is joined back for the conversations that are rendered.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Null text is treated
as empty and a null role as ``unknown``. Turns are ordered by number, nulls last, with ties broken
by content digest. Duplicate rows count once. All rows with a null id form a single conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.corpus import checkpoint_to_storage, text_or_empty
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ranking import add_row_numbers

_HASH_HALVES = ("high", "low")
_TURN_KEY_COLUMNS = ["conversation", "place"]


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format (ChatML by default) and the role whose turns the model is trained on."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape markers in ``content`` by inserting a space, so they cannot open or close a turn."""
        for marker in (self.start, self.end):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")
            )
        return content


def _with_turn_keys(chat_log: DataFrame) -> DataFrame:
    """Key each turn by a non-null ``conversation`` and ``place``, its sort key within it."""
    role = F.coalesce("role", F.lit("unknown"))
    content = F.concat_ws(":", F.length(role), role, text_or_empty())
    # All fields are nullable to match a key read from storage, so joins can reuse the partitioning.
    sort_key = F.struct(
        F.when(F.isnull("turn"), True).alias("unnumbered"),
        "turn",
        F.unhex(F.left(F.sha2(content, 256), F.lit(32))).alias("digest"),
    )
    return chat_log.select(
        F.struct("conv_id").alias("conversation"),
        sort_key.alias("place"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _compute_prefix_hashes(chat_log: DataFrame, stretch_turns: int) -> DataFrame:
    """Return each distinct turn with its ``row_no`` and a 128-bit hash of the ``prefix`` up to it.

    The hash is a cumulative XOR of per-turn hashes of content and position. To bound window size,
    it is computed in chunks of ``stretch_turns`` turns, then combined with earlier chunks' hashes.
    """
    numbered = add_row_numbers(
        _with_turn_keys(chat_log).select(_TURN_KEY_COLUMNS).distinct(),
        ["conversation"],
        ["place"],
    )
    turn_hashes = numbered.withColumns(
        {
            "stretch": F.floor((F.col("row_no") - 1) / stretch_turns),
            **{
                half: F.xxhash64(F.lit(half), "row_no", "place.digest")
                for half in _HASH_HALVES
            },
        }
    )
    chunk_window = Window.partitionBy("conversation", "stretch").orderBy("row_no")
    running_hashes = checkpoint_to_storage(
        turn_hashes.withColumns(
            {half: F.bit_xor(half).over(chunk_window) for half in _HASH_HALVES}
        )
    )

    conversation_window = Window.partitionBy("conversation").orderBy("stretch")
    carry_hashes = running_hashes.where(F.col("row_no") % stretch_turns == 0).select(
        "conversation",
        *(
            F.bit_xor(half).over(conversation_window).alias(f"carried_{half}")
            for half in _HASH_HALVES
        ),
        (F.col("stretch") + 1).alias("stretch"),
    )
    prefix = F.struct(
        *(F.expr(f"{h} ^ zeroifnull(carried_{h}) AS {h}") for h in _HASH_HALVES)
    )
    return running_hashes.join(
        carry_hashes, ["conversation", "stretch"], "left"
    ).select(
        *_TURN_KEY_COLUMNS,
        "row_no",
        F.col("group_size").alias("n_turns"),
        prefix.alias("prefix"),
    )


def _select_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    proper_prefixes = prefixes.where("row_no < n_turns").select("prefix").distinct()
    return (
        prefixes.where("row_no = n_turns")
        .groupBy("prefix", "n_turns")
        .agg(
            F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
        )
        .join(proper_prefixes, "prefix", "left_anti")
        .drop("prefix")
    )


def find_maximal_conversations(
    chat_log: DataFrame, stretch_turns: int = 1 << 16
) -> DataFrame:
    """Return ``conv_id, n_turns, n_copies`` for conversations that are not a prefix of a longer one.

    Conversations with identical roles and texts are counted in ``n_copies`` and deduplicated,
    keeping the smallest id.
    """
    maximal = _select_maximal_conversations(
        checkpoint_to_storage(_compute_prefix_hashes(chat_log, stretch_turns))
    )
    return maximal.select("conversation.conv_id", "n_turns", "n_copies")


def _trained_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute the character spans of the trained role's content and end markers once rendered."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + len(template.after_turn)).alias("length"),
            F.when(turn["is_trained"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>").alias("spans")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("length"), empty_spans), add_turn
    )["spans"]


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
    stretch_turns: int = 1 << 16,
) -> DataFrame:
    """Render the maximal conversations as ``conv_id, part, n_turns, n_copies, text``.

    See :func:`find_maximal_conversations` for how they are selected. ``trained_spans`` holds the
    zero-based, end-exclusive character ranges to compute the loss on. To bound task memory, a
    conversation with more than ``part_turns`` turns is split into parts 0, 1, 2 ..., which
    concatenate to the full text.
    """
    prefixes = checkpoint_to_storage(_compute_prefix_hashes(chat_log, stretch_turns))
    maximal = _select_maximal_conversations(prefixes).select("conversation", "n_copies")
    maximal_turns = lookup_join(prefixes, maximal, "conversation", spread_by=["row_no"])
    role = template.defused(F.col("role"))
    text = template.defused(F.col("text"))
    turn = F.struct(
        "row_no",
        F.concat(F.lit(template.start), role, F.lit(template.after_role)).alias("head"),
        F.concat(text, F.lit(template.end)).alias("body"),
        (F.col("role") == template.trained_role).alias("is_trained"),
    )
    part = F.floor((F.col("row_no") - 1) / part_turns).alias("part")
    rendered_turns = F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(template.after_turn))
    )
    return (
        _with_turn_keys(chat_log)
        .dropDuplicates(_TURN_KEY_COLUMNS)
        .join(maximal_turns, _TURN_KEY_COLUMNS)
        .groupBy("conversation", part, "n_copies")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conversation.conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            "n_copies",
            F.array_join(rendered_turns, "").alias("text"),
            _trained_spans(F.col("turns"), template).alias("trained_spans"),
        )
    )
