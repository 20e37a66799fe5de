"""Build training text from the event log of a chat service.

The log records events rather than final state: responses are streamed as deltas, prompts are
edited, and responses are regenerated. :func:`replay_events` replays each conversation in sequence
order to get its final messages, and :func:`render` applies a chat template::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANS]Hi![/ANS][ROLE]tool[MSG]42[/MSG]</s>

Everything runs in the JVM, and no step needs a whole conversation in one task: events are
aggregated per message, and very long conversations are rendered in parts.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from ledgerloom.operators.frames import with_computed

TARGET_ROLE = "assistant"

_BEGIN, _END = "<s>", "</s>"
_ROLE_TAGS = {"system": "SYS", "user": "INST", TARGET_ROLE: "ANS"}
_NAME_TAG, _OTHER_TAG = "ROLE", "MSG"
_TEXT_TAGS = "|".join([*_ROLE_TAGS.values(), _OTHER_TAG])

# (character, entity, lookahead): a character is escaped only when the lookahead pattern follows it.
_ESCAPES = (
    ("&", "&amp;", "amp;|lt;|lsqb;"),
    ("<", "&lt;", "/?s>"),
    ("[", "&lsqb;", rf"/?(?:{_TEXT_TAGS}|{_NAME_TAG})\]"),
)
_TURN_PATTERN = rf"(?s)(?:\[{_NAME_TAG}\](.*?))?\[({_TEXT_TAGS})\](.*?)\[/\2\]"

_OVERWRITE_EVENT_KINDS = ("message", "edit", "regenerate", "delete")


def replay_events(events: DataFrame) -> DataFrame:
    """Return the final ``(conv_id, position, message_id, role, text)`` of each message in a log.

    An event has ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``:

    * ``message`` creates a message with its text, ``edit`` overwrites that text, and ``regenerate``
      discards the current attempt and restarts from its own text;
    * ``delta`` appends its text;
    * ``delete`` removes the message unless a later event overwrites it.

    A message's ``position`` is its first ``seq``, and its role is the last non-null one, or empty.

    Duplicate events are applied once. Events with a null ``seq`` sort last. Ties on ``seq`` put
    deltas after the other kinds and are then ordered by text. Null text is treated as empty, and a
    null id is a valid grouping key. Unknown event kinds and extra columns are ignored. Empty input
    returns an empty result.
    """
    kind = col("kind")
    seq = coalesce(col("seq").cast("bigint"), lit(2**63 - 1))
    event = struct(
        seq.alias("seq"),
        (kind == "delta").alias("appends"),
        coalesce("text", lit("")).alias("text"),
        "kind",
        col("role").cast("string").alias("role"),
    )
    log = col("log")
    overwrite_from_end = array_position(reverse(log["appends"]), False).cast("int")
    n_active = when(overwrite_from_end > 0, overwrite_from_end).otherwise(size(log))
    messages = with_computed(
        events.filter(kind.isin("delta", *_OVERWRITE_EVENT_KINDS))
        .groupBy("conv_id", "message_id")
        .agg(sort_array(collect_set(event)).alias("log")),
        ["conv_id", "message_id"],
        position=log[0]["seq"],
        role=coalesce(try_element_at(array_compact(log["role"]), lit(-1)), lit("")),
        log=F.slice(log, -n_active, n_active),
    )
    return messages.filter(log[0]["kind"] != "delete").select(
        "conv_id",
        "position",
        "message_id",
        "role",
        array_join(log["text"], "").alias("text"),
    )


def render(messages: DataFrame, positions_per_part: int = 1 << 20) -> DataFrame:
    """Render the output of :func:`replay_events` as ``(conv_id, part, text, loss_spans)``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length`` of each assistant text, in code
    points. A new part begins every ``positions_per_part`` positions, so a typical conversation is
    one row. Ties on position are broken by message id.

    Control tokens inside texts and roles are escaped so that a message cannot inject a turn;
    :func:`parse_turns` reverses the escaping losslessly.
    """
    role = coalesce("role", lit(""))
    tag = try_element_at(_literal_map(_ROLE_TAGS), role)
    custom_opening = concat(
        lit(f"[{_NAME_TAG}]"), escape_text(role), lit(f"[{_OTHER_TAG}]")
    )
    turns = with_computed(
        messages,
        ["conv_id", "position", "message_id"],
        part=expr(f"position div {positions_per_part:d}"),
        opening=coalesce(concat(lit("["), tag, lit("]")), custom_opening),
        body=escape_text(coalesce("text", lit(""))),
        closing=concat(lit("[/"), coalesce(tag, lit(_OTHER_TAG)), lit("]")),
        is_learned=role == TARGET_ROLE,
    )

    text = concat("opening", "body", "closing")
    preceding = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position", "message_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = (
        len(_BEGIN)
        + zeroifnull(F.sum(length(text)).over(preceding))
        + length("opening")
    )
    span = struct("start", length("body").alias("length"))
    sorted_texts = sort_array(collect_list(struct("start", text.alias("text"))))["text"]
    return (
        turns.withColumn("start", start.cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            concat(lit(_BEGIN), array_join(sorted_texts, ""), lit(_END)).alias("text"),
            sort_array(collect_list(when(col("is_learned"), span))).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered text into an array of ``(role, text)`` structs, one per turn."""
    role_by_tag = _literal_map({tag: role for role, tag in _ROLE_TAGS.items()})

    def parse_turn(turn: Column) -> Column:
        role = coalesce(
            try_element_at(role_by_tag, turn["tag"]), unescape_text(turn["name"])
        )
        return struct(role.alias("role"), unescape_text(turn["body"]).alias("text"))

    groups = enumerate(("name", "tag", "body"), 1)
    matches = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group).alias(name)
        for group, name in groups
    )
    return transform(arrays_zip(*matches), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped substring for each loss span of a rendered text."""
    return transform(
        loss_spans,
        lambda span: unescape_text(text.substr(span["start"] + 1, span["length"])),
    )


def escape_text(text: Column) -> Column:
    for character, entity, lookahead in _ESCAPES:
        text = regexp_replace(text, f"{re.escape(character)}(?={lookahead})", entity)
    return text


def unescape_text(text: Column) -> Column:
    for character, entity, _ in reversed(_ESCAPES):
        text = replace(text, lit(entity), lit(character))
    return text


def _literal_map(entries: dict[str, str]) -> Column:
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))
