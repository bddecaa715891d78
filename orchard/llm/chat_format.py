"""Training text from logs of chat events.

A log holds events: a new message, a streamed delta, an edit or a regeneration. Each
conversation's events are sorted by sequence and folded into its final messages, which a
template then renders as segments of text, each under the loss or not. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Event kinds. A message, an edit or a regeneration starts its message's text anew; a delta adds to it.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: conv_id, messages (array of role, text, in order).

    ``events`` has conv_id, message_id, seq, kind, role and text. Events of a message apply
    in the order of ``seq`` (null first; ties by role, then text). A message stands where its
    first event stands and takes the last role that an event names. A null text is empty, a
    null kind a message. A null conversation or message id is an id of its own. A repeated
    event applies again, so a delta that comes twice adds its text twice. Other columns are
    ignored.
    """
    kind = F.coalesce("kind", F.lit(MESSAGE))
    event = F.struct("seq", "role", F.coalesce("text", F.lit("")).alias("text"), (kind != DELTA).alias("anew"))
    messages = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_list(event)).alias("events"))
    starts = F.array_position(F.reverse(F.transform("events", lambda e: e["anew"])), True)
    last = F.slice("events", F.when(starts > 0, F.size("events") - starts + 1).otherwise(1).cast("int"), F.size("events"))
    roles = F.array_compact(F.transform("events", lambda e: e["role"]))
    final = F.struct(
        F.try_element_at(roles, F.lit(-1)).alias("role"), F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text")
    )
    placed = messages.select("conv_id", F.col("events")[0]["seq"].alias("seq"), final.alias("m"), "message_id")
    row = F.struct("seq", "m.role", "m.text", "message_id")
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("messages")
    )


def escape(text: Column) -> Column:
    """Text in which no control string can occur; :func:`unescape` takes it back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def escape_role(role: Column) -> Column:
    """A role without control strings or line feeds."""
    return F.replace(escape(F.coalesce(role, F.lit(""))), F.lit("\n"), F.lit("<\\n>"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n>"), F.lit("\n")))


def render(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Each conversation as ``segments``: an array of (text, loss), to be read in a row.

    ``conversations`` is what :func:`fold_events` returns. Only the texts of
    ``trained_role`` are under the loss; a null role is rendered as an empty one.
    """

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    turns = F.transform(
        "messages",
        lambda m: F.array(
            segment(F.concat(F.lit(START), escape_role(m["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(m["text"]), F.coalesce(m["role"] == trained_role, F.lit(False))),
            segment(F.lit(f"{END}\n"), F.lit(False)),
        ),
    )
    return conversations.select("conv_id", F.flatten(turns).alias("segments"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations: conv_id, formatted, turns (role, text) and loss_texts."""
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    parts = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda p: p != "")
    body = F.transform(parts, lambda p: F.substr(p, F.lit(len(START) + 1)))
    turns = F.transform(
        body,
        lambda b: F.struct(
            unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
            unescape(F.substr(b, F.instr(b, "\n") + 1)).alias("text"),
        ),
    )
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return rendered.withColumn("formatted", formatted).select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss_texts"))
