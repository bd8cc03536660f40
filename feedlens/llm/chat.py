"""Format conversations as training windows within a token budget, using only Spark built-ins.

Each turn is rendered as ``<turn>role<text>content</turn>``. To prevent marker injection, role and
content are escaped by doubling backslashes and inserting one after the ``<`` of any marker.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    format_string,
    greatest,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from feedlens.llm.spans import piece_end_offsets
from feedlens.llm.stages import Store, scratch_tables, materialise
from feedlens.operators.joins import join_lookup
from feedlens.operators.ordering import with_running_aggregate

OPEN, TEXT, CLOSE = "<turn>", "<text>", "</turn>"

# One token for each of the three markers, plus one for the role.
TURN_OVERHEAD_TOKENS = 4


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=/?turn>|text>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per chunk of up to four alphanumerics or other non-space character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def _order_turns(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Sort turns into range partitions, escape them and assign an increasing ``row_id``."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return (
        conversations.select(
            "conv_id", "turn", role, text, spark_partition_id().alias("origin")
        )
        .orderBy("conv_id", asc_nulls_last("turn"), "role", "text", "origin")
        .select(
            "conv_id",
            monotonically_increasing_id().alias("row_id"),
            spark_partition_id().alias("slice"),
            escape(col("role")).alias("role"),
            escape(col("text")).alias("text"),
        )
        .withColumn(
            "tokens", count_tokens(col("text")).cast("bigint") + TURN_OVERHEAD_TOKENS
        )
    )


def _with_prefix_sums(turns: DataFrame, store: Store) -> DataFrame:
    """Compute each turn's global ``index`` and its global ``start`` and ``end`` token offsets."""
    offsets = turns.selectExpr(
        "conv_id", "row_id", "slice", "tokens", "role = 'system' AS system"
    )
    for name, value in (("index", lit(1)), ("end", col("tokens"))):
        offsets = store(
            with_running_aggregate(
                offsets, name, value, order=["row_id"], band=col("slice")
            )
        )
    return offsets.withColumn("start", col("end") - col("tokens"))


def _window_spans(
    offsets: DataFrame, budget: int, history_tokens: int, store: Store
) -> DataFrame:
    """Compute each window's ``first`` and ``last`` new turn and earliest history token offset.

    Tokens after the system turn are split into frames of size ``room`` (the remaining budget) that
    overlap by the history length. A turn is new in the first frame that contains its end. If it
    starts before that frame, it gets its own window. Window assignment therefore depends only on
    the turn's prefix sum.
    """
    system_tokens = min_by(when(col("system"), col("tokens")).otherwise(0), "index")
    conversation_stats = offsets.groupBy("conv_id").agg(
        F.min("index").alias("opening"),
        F.max("index").alias("closing"),
        (system_tokens > 0).alias("has_system"),
        (F.min("start") + system_tokens).alias("base"),
        greatest(budget - system_tokens, lit(1)).alias("room"),
    )
    return (
        join_lookup(offsets, store(conversation_stats), ["conv_id"])
        .withColumn("history", least(lit(history_tokens), expr("room DIV 2")))
        .withColumn("stride", expr("room - history"))
        .withColumn("frame", expr("greatest(end - base - history - 1, 0) DIV stride"))
        .withColumn("alone", expr("frame > 0 AND start - base < frame * stride"))
        .groupBy("opening", "closing", "has_system", "frame", "alone")
        .agg(
            F.min("index").alias("first"),
            F.max("index").alias("last"),
            expr("greatest(min(start - history), max(end - room)) AS history_start"),
        )
        .filter("NOT (has_system AND last = opening AND last < closing)")
    )


def _assign_turns_to_windows(
    spans: DataFrame, offsets: DataFrame, history_turns: int
) -> DataFrame:
    """Return one row per turn per window, flagging context turns as ``repeated``."""
    opening = col("opening")
    first = col("first")
    index = col("index")
    turn_indices = sequence(greatest(first - history_turns, opening), "last")
    indices_with_system = when(
        col("has_system"), array_union(array(opening), turn_indices)
    )
    is_system = col("has_system") & (index == opening)
    first_new = when(col("has_system") & (first == opening + 1), opening).otherwise(
        first
    )
    return (
        spans.withColumn("index", explode(coalesce(indices_with_system, turn_indices)))
        .join(offsets.select("index", "start", "row_id"), "index")
        .filter(is_system | (index >= first) | (col("start") >= col("history_start")))
        .select(
            "row_id",
            (first_new - opening).alias("first_turn"),
            (index < first_new).alias("repeated"),
        )
    )


def _render_windows(window_turns: DataFrame) -> DataFrame:
    is_target = (col("role") == "assistant") & ~col("repeated")
    turn = struct(
        "row_id",
        concat(lit(OPEN), "role", lit(TEXT), "text", lit(CLOSE)).alias("written"),
        when(is_target, length("text")).alias("target_chars"),
    )

    def build_loss_span(n_chars: Column, turn_end: Column) -> Column:
        end = turn_end - len(CLOSE)
        return when(
            n_chars > 0, struct((end - n_chars).alias("start"), end.alias("end"))
        )

    turn_ends = piece_end_offsets(
        transform("turns.written", lambda rendered: length(rendered))
    )
    return (
        window_turns.groupBy("conv_id", "first_turn")
        .agg(
            count_if("repeated").alias("n_repeated"),
            F.sum("tokens").alias("n_tokens"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .withColumn("text", array_join("turns.written", ""))
        .withColumn(
            "loss_spans", zip_with("turns.target_chars", turn_ends, build_loss_span)
        )
        .withColumn("loss_spans", array_compact("loss_spans"))
        .drop("turns")
    )


def build_chat_windows(
    conversations: DataFrame,
    budget: int = 1024,
    history_tokens: int = 256,
    history_turns: int = 2,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Split ``conversations`` (conv_id, turn, role, text) into windows at turn boundaries.

    Each window contains the conversation's leading system turn, up to ``history_turns`` earlier
    turns capped at ``history_tokens``, and then its new turns, all within ``budget`` tokens.
    Every turn is new in exactly one window. Output rows contain ``conv_id``, ``first_turn`` (the
    zero-based index of the first new turn), ``n_repeated`` (the number of context turns before it),
    ``n_tokens``, ``text``, and ``loss_spans`` (end-exclusive code point ranges of the new
    assistant texts).

    A turn that does not fit alongside the system turn is not truncated; its window is flagged
    ``over_budget``. Null roles and texts are treated as empty strings, null IDs form one
    conversation, and null turn numbers sort last. Ties are broken by role and text, and duplicate
    rows count as separate turns. Other columns are ignored, and empty input produces empty output.
    No task needs to hold more than one window of a conversation, regardless of its length.
    """
    if budget < 1 or min(history_tokens, history_turns) < 0:
        raise ValueError("The budget must be positive, and the history not negative")
    turns = materialise(_order_turns(conversations, count_tokens))
    with scratch_tables(conversations.sparkSession) as store:
        offsets = _with_prefix_sums(turns, store)
        spans = _window_spans(offsets, budget, history_tokens, store)
        assignments = materialise(
            _assign_turns_to_windows(spans, offsets, history_turns)
        )
    windows = _render_windows(assignments.join(turns, "row_id"))
    return windows.withColumn("over_budget", col("n_tokens") > budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its new ``turns`` (role, text) and its ``loss_text``."""

    def parse_turn(rendered: Column) -> Column:
        role = substr(substring_index(rendered, TEXT, 1), lit(len(OPEN) + 1))
        text = substring_index(rendered, TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_loss_text(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["end"] - span["start"]))

    def is_new_turn(rendered: Column, index: Column) -> Column:
        return (index >= col("n_repeated")) & (rendered != "")

    return windows.withColumns(
        {
            "turns": transform(F.filter(split("text", CLOSE), is_new_turn), parse_turn),
            "loss_text": array_join(transform("loss_spans", extract_loss_text), ""),
        }
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums to verify that formatting dropped or duplicated nothing.

    ``turns_sha256`` covers each new turn's role and text, each followed by a newline.
    ``loss_sha256`` covers all text in the loss spans. SHA-256 does not support partial aggregation,
    so unlike the formatting step, this report collects each conversation into a single row.
    """
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    window = struct("first_turn", array_join(lines, "").alias("lines"), "loss_text")
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("loss_text")).alias("loss_chars"),
            F.sum(length("text")).alias("formatted_chars"),
            sort_array(collect_list(window)).alias("windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("windows.lines", ""), 256).alias("turns_sha256"),
            "loss_chars",
            sha2(array_join("windows.loss_text", ""), 256).alias("loss_sha256"),
            "formatted_chars",
            size("windows").cast("bigint").alias("n_windows"),
        )
    )
