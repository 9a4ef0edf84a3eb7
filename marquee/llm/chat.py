"""Chat conversations as training text with a loss mask.

A ``ChatTemplate`` declares, for each role, the segments that a turn emits and which of them count
for the loss, and a finite-state machine over roles: which role may follow which. ``chat_segments`` runs the machine over
each conversation and emits its segments; ``render_chats`` joins them to one text with the mask as character
spans; ``parse_chats`` reads turns and masked text back from that text alone.

Control strings inside texts are escaped: ``<|`` becomes ``<\\|``, and a ``<`` followed by backslashes and a bar
gains one more backslash, so no text can open or close a turn and unescaping restores it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A segment is (literal text, False) or one of these fields with its loss flag.
ROLE = "{role}"
TEXT = "{text}"


def _turn(loss: bool) -> tuple[tuple[str, bool], ...]:
    return ((TURN_START, False), (ROLE, False), ("\n", False), (TEXT, loss), (f"{TURN_END}\n", False))


@dataclass(frozen=True)
class ChatTemplate:
    """Segments per role, segments for every other role, and the roles allowed at the start and after each role."""

    roles: dict[str, tuple[tuple[str, bool], ...]] = field(
        default_factory=lambda: {"system": _turn(False), "user": _turn(False), "assistant": _turn(True)}
    )
    other: tuple[tuple[str, bool], ...] = _turn(False)
    first: tuple[str, ...] = ("system", "user")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on the line of its turn mark, so its line breaks are written as ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    plain = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(plain, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def _segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    fields = {ROLE: _escape_role(role), TEXT: escape(text)}

    def emit(parts):
        return F.array(*[F.struct(fields.get(part, F.lit(part)).alias("text"), F.lit(loss).alias("loss")) for part, loss in parts])

    out = None
    for name, parts in template.roles.items():
        out = F.when(role == name, emit(parts)) if out is None else out.when(role == name, emit(parts))
    return emit(template.other) if out is None else out.otherwise(emit(template.other))


def _valid(template: ChatTemplate, roles: Column) -> Column:
    """Run the machine: the state is the last accepted role; a role that may not follow leads to a state without exit."""
    moves = [("start", role) for role in template.first] + [(a, b) for a, after in template.follows.items() for b in after]
    allowed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in moves]) if moves else None
    if allowed is None:
        return F.size(roles) == 0
    step = lambda state, role: F.when(F.array_contains(allowed, F.struct(state.alias("a"), role.alias("b"))), role).otherwise(F.lit("refused"))
    return F.aggregate(roles, F.lit("start"), step) != "refused"


def chat_segments(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """The segments of every conversation of ``chats`` (conv_id, turn, role, text).

    Returns one row per conversation: ``conv_id``, ``valid`` (the order of roles is one that the template allows),
    ``n_turns`` and ``segments``, an array of (text, loss) in order.

    Null roles and texts count as empty; a role without a place in the template uses its ``other`` segments and makes the
    conversation invalid. Turns are ordered by ``turn`` (nulls first), ties by role, then text; repeated rows are
    turns of their own. Rows without a ``conv_id`` form one conversation. Other columns are ignored. Invalid conversations
    are emitted all the same, for the caller to keep or drop. A conversation is one training example, so its turns are
    brought together in one row.
    """
    template = template or ChatTemplate()
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    grouped = chats.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return grouped.select(
        "conv_id",
        _valid(template, F.col("turns.role")).alias("valid"),
        F.size("turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("turns", lambda t: _segments(template, t["role"], t["text"]))).alias("segments"),
    )


def render_chats(segments: DataFrame) -> DataFrame:
    """Join segments: ``conv_id``, ``valid``, ``formatted`` and ``loss_spans``, 0-based (start, end) character positions under the loss.

    Masked segments that hold no text have no span.
    """
    # Each segment adds its length to a running position; the fold keeps the spans that count.
    begin = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("spans"))

    def step(acc, segment):
        end = acc["at"] + F.length(segment["text"])
        span = F.array(F.struct(acc["at"].alias("start"), end.alias("end")))
        counts = segment["loss"] & (end > acc["at"])
        return F.struct(end.alias("at"), F.when(counts, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return segments.select(
        "conv_id",
        "valid",
        F.array_join("segments.text", "").alias("formatted"),
        F.aggregate("segments", begin, step, lambda acc: acc["spans"]).alias("loss_spans"),
    )


def parse_chats(rendered: DataFrame) -> DataFrame:
    """Read back ``turns`` (role, text) and ``loss_text`` (everything under the mask, unescaped) from ``formatted``."""
    raw = F.filter(F.split("formatted", r"<\|im_start\|>", -1), lambda part: part != "")
    tail = len(TURN_END) + 1

    def read(part):
        head = F.position(F.lit("\n"), part)
        body = F.substring(part, head + 1, F.length(part) - head - tail)
        return F.struct(_unescape_role(F.substring(part, F.lit(1), head - 1)).alias("role"), unescape(body).alias("text"))

    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return rendered.select(
        "conv_id", "valid", "formatted", F.transform(raw, read).alias("turns"), F.array_join(masked, "").alias("loss_text")
    )


def chat_digests(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format ``chats`` and summarise what can be read back: counts and SHA-256 digests of turns and of the text under the loss."""
    parsed = parse_chats(render_chats(chat_segments(chats, template)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
