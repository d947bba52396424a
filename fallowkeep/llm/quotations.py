"""Convert threads with quoted replies into chat conversations, using only built-in Spark operators.

Email and forum replies prefix quoted text with one ``>`` per nesting level. Quoted passages are
normalised, hashed and joined to the message where they first appeared, which identifies each
reply's parent. Following the parent links yields conversations in reply order, without quotes.

A thread is never collected into a single task: reply chains are resolved by pointer doubling, and
long conversations are paginated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import is_true, named
from fallowkeep.llm.rows import restored, to_working_frame
from fallowkeep.llm.words import digest, let
from fallowkeep.operators.graph import follow_chains
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, settled

QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[ \t>]*+"
ATTRIBUTION_PATTERN = r"(?iu)(wrote|writes|schrieb[^:]{0,80}|écrit|escribió)\s?:\s*+$"
# Split on sentence and paragraph boundaries, so quotes match regardless of line wrapping.
PASSAGE_BREAK_PATTERN = r"(?<=[.!?])\s|\n[ \t\r]*+\n"
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def link_quotations(
    messages: DataFrame,
    thread: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Assign each message to a conversation, and strip its quotes and "... wrote:" lines.

    A message's parent is the earlier message in its thread that it quotes at the lowest nesting
    level. Ties go to the most quoted message, then the latest. The first reply to a message
    continues its conversation. Later replies start new ones, as do messages with no matched quote.

    Adds ``message_id`` (a digest of the four input columns), ``parent_id`` (null if there is no
    parent), ``conversation_id`` (the id of its first message) and a zero-based ``position``.

    Messages with a null thread form one thread. A null ``order`` sorts last, and ties are broken by
    id. Duplicate rows count as one message and get the same results. Null text stays null.
    """
    key_cols = enumerate((thread, order, role, text))
    natural_key = F.struct(*(named(name).alias(f"part_{i}") for i, name in key_cols))
    message_key = F.struct(
        named(order).isNull().alias("undated"),
        named(order).alias("sent"),
        digest(F.to_json(natural_key)).alias("id"),
    )
    working_df = to_working_frame(
        messages,
        thread=F.xxhash64(named(thread)),
        message=message_key,
        text=named(text),
    )
    reply_tree_df = _resolve_reply_tree(working_df.select("thread", "message", "text"))
    joined_df = lookup_join(
        working_df.withColumn("id", F.col("message.id")),
        "id",
        reply_tree_df,
        "id",
        "left",
    )

    unquoted_lines = F.filter(_parse_lines(F.col("text")), lambda line: line.level == 0)
    result_cols = {
        text: F.btrim(F.array_join(unquoted_lines.content, "\n"), F.lit(" \t\r\n")),
        "message_id": F.lower(F.hex("id")),
        "parent_id": F.lower(F.hex("parent")),
        "conversation_id": F.lower(F.hex("opening")),
        "position": F.col("steps"),
    }
    return restored(joined_df, messages, result_cols)


def build_chat_transcripts(
    linked_df: DataFrame,
    page_size: int = 256,
    template: str = CHAT_TEMPLATE,
    thread: str = "conv_id",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Paginate the conversations from ``link_quotations`` into rows of up to ``page_size`` messages.

    Returns the thread, ``conversation_id``, ``page``, ``replies_to`` (the parent of the page's
    first message), the ``messages`` in reply order, and their ``transcript``. The transcript applies
    ``template`` to each role and text, rendering a null role as "unknown" and null text as empty.
    """
    message_struct = F.struct(
        "position", "message_id", named(role).alias("role"), named(text).alias("text")
    )
    pages_df = linked_df.groupBy(
        named(thread),
        "conversation_id",
        F.expr(f"position div {page_size:d}").alias("page"),
    ).agg(
        F.min_by("parent_id", "position").alias("replies_to"),
        F.sort_array(F.collect_set(message_struct)).alias("messages"),
    )

    def render_message(message: Column) -> Column:
        speaker = F.coalesce(message.role, F.lit("unknown"))
        return F.format_string(template, speaker, F.coalesce(message.text, F.lit("")))

    return pages_df.withColumn(
        "transcript", F.array_join(F.transform("messages", render_message), "")
    )


@settled
def _resolve_reply_tree(messages: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``parent``, conversation root (``opening``) and depth (``steps``)."""
    parents_df = Materialized(
        _find_parent_messages(Materialized(_extract_passages(messages)).rows)
    ).rows
    first_replies_df = parents_df.groupBy(F.col("parent").alias("next")).agg(
        F.min("message").alias("message")
    )
    pointers_df = Materialized(
        messages.select("message")
        .distinct()
        .join(parents_df, "message", "left")
        .join(first_replies_df, "message", "left")
        .selectExpr("message.id AS node", "next.id AS next", "parent.id AS parent")
    ).rows
    return (
        follow_chains(pointers_df, may_merge=False)
        .join(pointers_df, "node")
        .selectExpr("node AS id", "parent", "end AS opening", "steps")
    )


def _find_parent_messages(passages_df: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``message`` that quotes an earlier one."""
    originals_df = (
        passages_df.filter("level = 0")
        .groupBy("passage")
        .agg(F.min("message").alias("author"))
    )
    return (
        lookup_join(
            passages_df.filter("level > 0"), "passage", originals_df, "passage", "inner"
        )
        .filter("author < message")
        .groupBy("message", "author", "level")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message")
        .agg(
            F.max_by("author", F.struct(-F.col("level"), "chars", "author")).alias(
                "parent"
            )
        )
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Explode messages into passages, each with its ``level``, ``chars`` and thread-scoped hash."""

    def group_by_level(lines: Column) -> Column:
        def extract_level(level: Column) -> Column:
            masked_lines = F.transform(
                lines, lambda line: F.when(line.level == level, line.content)
            )
            return F.struct(
                level.alias("level"),
                F.array_join(masked_lines, "\n", "").alias("content"),
            )

        return F.transform(F.array_distinct(lines.level), extract_level)

    normalised = F.lower(F.regexp_replace("content", r"[^\p{L}\p{M}\p{N}]+", ""))
    return (
        messages.select(
            "thread",
            "message",
            F.inline(let(_parse_lines(F.col("text")), group_by_level)),
        )
        .withColumn("content", F.explode(F.split("content", PASSAGE_BREAK_PATTERN)))
        .filter(F.col("content").rlike(r"[\p{L}\p{N}]"))
        .select(
            "message",
            "level",
            F.length(normalised).alias("chars"),
            F.xxhash64("thread", normalised).alias("passage"),
        )
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and ``content``, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        content = F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "")
        return F.struct(level.alias("level"), content.alias("content"))

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.get(
                lines, i + F.when(F.get(lines, i + 1).content == "", 2).otherwise(1)
            )
            return is_true(next_line.level > line.level) & line.content.rlike(
                ATTRIBUTION_PATTERN
            )

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    return let(F.transform(F.split(text, r"\r?\n"), parse_line), drop_attributions)
