"""Reconstruct reply threads from quoted text. No Python runs on executors.

Mail and forum archives often lack reply metadata, but a reply still quotes its parent with ``>``,
its grandparent with ``> >``, and so on. Joining quoted passages by hash to the messages they first
appeared in recovers the reply tree, after which the quotes can be stripped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    format_string,
    get,
    greatest,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from indicator_mart.llm.columns import let
from indicator_mart.operators.joins import broadcast_if_small, lookup_join
from indicator_mart.operators.ordering import get_id_blocks, with_adjacent_value
from indicator_mart.sources.scratch import materialize, materialize_job_result

MESSAGES_PER_PART = 256

_MESSAGE_KEY = ["conv_id", "turn"]
_QUOTE_PREFIX_PATTERN = r"^[\s>]*"
_CHAT_MARKER_PATTERN = r"<\|(im_start|im_end)\|>"

# Quote attribution lines that mail clients add in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = r"(?i)\b(?:wrote|writes|schrieb.{0,100}|a écrit|escribió) ?:$"


def build_reply_threads(
    messages: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into threads in reply order and strip quotes.

    ``conv_id`` is the scope for quote matching, such as a topic or a whole mailing list, and
    ``turn`` increases over time within it. A message's parent is the earlier message that
    originated the longest passage at its shallowest matched quote level, with ties going to the
    later message. A message with no parent starts a thread. Passages are lines and paragraphs,
    compared after normalizing case and whitespace.

    Returns conv_id, thread (the turn of the root message), part, messages and chat. Messages have
    position, turn, reply_to, depth, role and text, and are in depth-first order: each is followed
    by its replies, oldest first. ``chat`` holds the same messages as one ChatML string. Threads
    longer than ``part_messages`` are split into parts to bound row size.

    Null text is treated as empty, long text is not truncated, and a null role becomes ``unknown``.
    Exact duplicates are removed, and distinct rows with the same turn share a position. A row with
    a null conv_id or turn becomes a single-message thread.
    """
    parsed = let(_parse_lines(ifnull("text", lit(""))), _split_text_and_quotes)
    parsed = messages.select(
        "conv_id",
        col("turn").cast("long"),
        ifnull("role", lit("unknown")).alias("role"),
        inline(array(parsed)),
    )
    parsed = materialize(parsed, "messages")
    has_key = isnotnull("conv_id") & isnotnull("turn")
    keyed_messages = parsed.filter(has_key)

    def compute_positions() -> DataFrame:
        return _with_thread_positions(
            materialize(_build_reply_tree(keyed_messages), "reply-tree")
        )

    positions = materialize_job_result(
        messages.sparkSession, compute_positions, "places"
    )
    message = struct("position", "turn", "reply_to", "depth", "role", "text")
    part = floor(col("position") / part_messages).alias("part")
    threads = (
        keyed_messages.join(broadcast_if_small(positions), _MESSAGE_KEY)
        .groupBy("conv_id", "thread", part)
        .agg(sort_array(collect_set(message)).alias("messages"))
    )
    singleton_threads = (
        parsed.filter(~has_key)
        .drop("passages")
        .distinct()
        .withColumns({"position": lit(0), "reply_to": lit(None), "depth": lit(0)})
        .select("conv_id", "turn", part, array(message))
    )
    return threads.union(singleton_threads).withColumn(
        "chat", format_chatml(col("messages"))
    )


def format_chatml(messages: Column) -> Column:
    """Format an array of messages with ``role`` and ``text`` fields as a ChatML string.

    Pipes are stripped from ChatML markers inside a message so that it cannot inject a turn.
    """

    def format_message(message: Column) -> Column:
        escaped = (
            regexp_replace(message[name], _CHAT_MARKER_PATTERN, "<$1>")
            for name in ("role", "text")
        )
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", *escaped)

    return array_join(transform(messages, format_message), "")


def _parse_lines(text: Column) -> Column:
    """Parse each line into its raw text (``written``), quote ``level`` and normalized ``words``."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        body = ltrim(line, lit("> \t"))
        normalized = trim(regexp_replace(lower(body), r"\s(?:\s+|(?<! ))", " "))
        return struct(
            line.alias("written"), level.alias("level"), normalized.alias("words")
        )

    return transform(split(text, r"\r?\n"), parse_line)


def _split_text_and_quotes(lines: Column) -> Column:
    indices = sequence(lit(0), size(lines) - 1)

    def get_field(index: Column, name: str) -> Column:
        return get(lines, index)[name]

    def find_boundaries(step: int) -> Column:
        """Return the indices of lines that start (step -1) or end (step 1) a paragraph."""

        def is_boundary(index: Column) -> Column:
            same_level = get_field(index + step, "level").eqNullSafe(
                get_field(index, "level")
            )
            paragraph_continues = same_level & (get_field(index + step, "words") != "")
            return (get_field(index, "words") != "") & ~paragraph_continues

        return F.filter(indices, is_boundary)

    def build_passage(first: Column, last: Column) -> Column:
        line_texts = transform(
            sequence(first, last), lambda index: get_field(index, "words")
        )
        return let(
            array_join(line_texts, " "),
            lambda passage_text: struct(
                get_field(first, "level").alias("level"),
                xxhash64(passage_text).alias("passage"),
                octet_length(passage_text).alias("length"),
            ),
        )

    def is_body_line(line: Column, index: Column) -> Column:
        level_after_blank = when(
            get_field(index + 1, "words") == "", get_field(index + 2, "level")
        )
        precedes_quote = (
            greatest(get_field(index + 1, "level"), level_after_blank, lit(0)) > 0
        )
        return (line["level"] == 0) & ~(
            precedes_quote & line["words"].rlike(_ATTRIBUTION_PATTERN)
        )

    paragraphs = zip_with(find_boundaries(-1), find_boundaries(1), build_passage)
    single_lines = transform(indices, lambda index: build_passage(index, index))
    passages = F.filter(
        concat(paragraphs, single_lines), lambda passage: passage["length"] > 0
    )
    body = array_join(F.filter(lines, is_body_line)["written"], "\n")
    text = btrim(regexp_replace(body, r"\n{3,}", "\n\n"), lit("\n"))
    return struct(text.alias("text"), passages.alias("passages"))


def _build_reply_tree(parsed: DataFrame) -> DataFrame:
    """Return one row per message, with its parent's turn in ``reply_to`` (null for a root)."""
    passages = parsed.select(*_MESSAGE_KEY, inline("passages"))
    originals = passages.filter(col("level") == 0).groupBy("conv_id", "passage")
    originals = originals.agg(F.min("turn").alias("reply_to"))
    matched_quotes = lookup_join(
        passages.filter(col("level") > 0), originals, ["conv_id", "passage"]
    )
    match_priority = struct(-col("level"), "length", "reply_to").alias("evidence")
    return (
        matched_quotes.filter(col("reply_to") < col("turn"))
        .select(*_MESSAGE_KEY, match_priority)
        .unionByName(parsed.select(_MESSAGE_KEY), allowMissingColumns=True)
        .groupBy(_MESSAGE_KEY)
        .agg(F.max("evidence")["reply_to"].alias("reply_to"))
    )


def _with_thread_positions(tree: DataFrame) -> DataFrame:
    """Add each message's thread, position and depth without collecting whole threads.

    An Euler tour enters and exits every message once, and each step points to its predecessor.
    Pointer jumping doubles the distance covered on every iteration and accumulates the number of
    messages entered. No two steps share a predecessor, so the joins are not skewed for any tree.
    """
    steps = materialize(_build_euler_tour(tree), "walk")
    while not (pending := steps.filter(isnotnull("before"))).isEmpty():
        predecessors = steps.select(
            "conv_id", col("step").alias("before"), struct("*").alias("far")
        )
        jumped = pending.join(
            broadcast_if_small(predecessors), ["conv_id", "before"]
        ).withColumns(
            {
                "before": col("far.before"),
                "thread": col("far.thread"),
                "entered": col("entered") + col("far.entered"),
                "open": col("open") + col("far.open"),
            }
        )
        steps = materialize(
            steps.filter(isnull("before")).unionByName(jumped.drop("far")), "walk"
        )
    return steps.filter("step.enters").select(
        "conv_id",
        "step.turn",
        "reply_to",
        "thread",
        (col("entered") - 1).alias("position"),
        (col("open") - 1).alias("depth"),
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Return an entry and an exit step per message, each with its predecessor in ``before``."""
    replies = tree.filter(isnotnull("reply_to"))
    blocks = [[block] for block in get_id_blocks("turn")]
    previous_siblings = with_adjacent_value(
        replies,
        "turn",
        "elder",
        group=["conv_id", "reply_to"],
        order=["turn"],
        blocks=blocks,
    )
    children = replies.select("conv_id", "reply_to", "turn").toDF(
        *_MESSAGE_KEY, "youngest"
    )
    node_links = (
        tree.unionByName(previous_siblings, allowMissingColumns=True)
        .unionByName(children, allowMissingColumns=True)
        .groupBy(_MESSAGE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("reply_to", "elder", "youngest")))
    )

    def build_step(turn_col: str, is_entry: bool) -> Column:
        fields = struct(col(turn_col).alias("turn"), lit(is_entry).alias("enters"))
        return when(isnotnull(turn_col), fields)

    def build_row(is_entry: bool, prev_exit_col: str, prev_entry_col: str) -> Column:
        return struct(
            build_step("turn", is_entry).alias("step"),
            coalesce(
                build_step(prev_exit_col, False), build_step(prev_entry_col, True)
            ).alias("before"),
            lit(int(is_entry)).cast("long").alias("entered"),
            lit(1 if is_entry else -1).cast("long").alias("open"),
        )

    steps = array(
        build_row(True, "elder", "reply_to"), build_row(False, "youngest", "turn")
    )
    return node_links.select(
        "conv_id", "reply_to", col("turn").alias("thread"), inline(steps)
    )
