"""Rebuild conversations from their event log and format them for training.

A log row is one event of a message: a ``delta`` appends text, an ``edit`` replaces the text so
far, ``regenerate`` discards it. Messages are folded first, each on its own, so that a long
conversation never has all its events in one task; only final messages meet in one row.

Format: ``<|start|>role``, a line break, the text and ``<|end|>`` for each message. Text that looks
like a control string, of this or other common formats, gets a backslash inside, and one more
where backslashes already stand there, so that it can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"
_CONTROL = r"(?:\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*{_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{_CONTROL})", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (place in the conversation), ``role``, ``sequence``
    (order in the log), ``event`` and ``text``. Events delivered twice count once; null texts and
    roles are empty; an unknown event is taken as a delta; an event without a sequence comes first.
    Events that tie are ordered by kind (``regenerate``, ``edit``, others), then by text, so that no
    delta is lost to them.
    """
    events = events.withColumn("sequence", F.coalesce(F.col("sequence").cast("long"), F.lit(-2**63)))
    kind = F.when(F.col("event") == "regenerate", 0).when(F.col("event") == "edit", 1).otherwise(2)
    events = events.withColumns({
        "kind": kind, "text": F.when(F.col("event") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))})
    # A repeated delivery is the same in all of these, so one of each is kept before the texts are joined.
    events = events.dropDuplicates(["conv_id", "message", "sequence", "kind", "text"])
    events = events.withColumn("piece", F.struct("sequence", "kind", "text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.max_by("role", "piece").alias("role"),
        F.coalesce(F.max(F.when(F.col("kind") < 2, F.col("piece"))), F.min("piece")).alias("since"),
        F.array_sort(F.collect_list("piece")).alias("events"))
    text = "array_join(transform(filter(events, e -> e >= since), e -> e.text), '')"
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.expr(text).alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss``: the spans (code points, end exclusive) of assistant texts.

    ``messages`` has ``conv_id``, ``message``, ``role`` and ``text``. Roles are written URL-encoded, so they hold no control string or line break.
    """
    head = F.concat(F.lit(START), F.url_encode(F.col("role")), F.lit("\n"))
    turn = F.struct(
        "message", head.alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("loss"))
    joined = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = f"""
        aggregate(turns, struct(0L AS at, CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>) AS loss),
            (a, t) -> struct(
                a.at + char_length(t.head) + char_length(t.body) + {len(END)} AS at,
                IF(t.loss, concat(a.loss, array(struct(a.at + char_length(t.head) AS start,
                    a.at + char_length(t.head) + char_length(t.body) AS end))), a.loss) AS loss),
            a -> a.loss)"""
    return joined.select(
        "conv_id",
        F.expr(f"array_join(transform(turns, t -> t.head || t.body || '{END}'), '')").alias("formatted"),
        F.expr(spans).alias("loss"))


def read_formatted(formatted: Column) -> Column:
    """The messages of a formatted conversation again: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda part: part != "")

    def message(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.substring(head, len(START) + 1, F.char_length(head)))
        return F.struct(role.alias("role"),
                        unescape(F.substring(part, F.char_length(head) + 2, F.char_length(part))).alias("text"))

    return F.transform(parts, message)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format every logged conversation and report what can be read back from the result."""
    formatted = format_conversations(fold_events(events)).withColumn("turns", read_formatted(F.col("formatted")))
    turns = F.expr("array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')")
    masked = F.array_join(F.transform("loss", lambda span: unescape(F.substring(
        F.col("formatted"), (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), "")
    return formatted.withColumn("masked", masked).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("masked").cast("long").alias("loss_chars"),
        F.sha2(F.col("masked").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
