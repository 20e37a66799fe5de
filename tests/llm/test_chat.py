"""Test event replay against a sequential reference, and chat rendering by round trip.

All chat turns are synthetic.
"""

import random
import re

from pyspark.sql.functions import col

from ledgerloom.llm import chat
from ledgerloom.operators.frames import from_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, with_clashing_columns
from tests.support import collect_tuples

EVENT_SCHEMA = (
    "conv_id bigint, seq bigint, message_id int, kind string, role string, text string"
)
CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANS]",
    "[/ANS]",
    "[SYS]",
    "[ROLE]",
    "[MSG]",
    "[/MSG]",
]


def run_fold_events(spark, events):
    return chat.replay_events(
        with_clashing_columns(from_rows(spark, events, EVENT_SCHEMA))
    )


def test_shuffled_log_with_duplicates_matches_sequential_replay(spark):
    rng, events, messages = random.Random(0), [], {}
    kinds = ["delta"] * 6 + ["message", "edit", "regenerate", "delete"]
    for seq in range(3000):
        key = rng.choice([None, *range(40)]), rng.choice([None, *range(12)])
        kind, role = rng.choice(kinds), rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, "", f"{seq} ", "é"])
        events.append((key[0], seq, key[1], kind, role, text))
        position, old_role, old_text = messages.get(key, (seq, "", ""))
        appended = None if old_text is None else old_text + (text or "")
        new_text = {"delta": appended, "delete": None}.get(kind, text or "")
        messages[key] = position, role or old_role, new_text
    events += [
        *events[:500],
        (1, -1, 1, "typing", "user", "…"),
        (1, -2, 1, None, None, None),
    ]
    rng.shuffle(events)
    assert sorted_rows(run_fold_events(spark, events).collect()) == sorted_rows(
        (conv_id, position, message_id, role, text)
        for (conv_id, message_id), (position, role, text) in messages.items()
        if text is not None
    )


def test_orders_tied_and_null_sequence_numbers(spark):
    updates = [
        (None, "delta", "!"),
        (1, "delta", "c"),
        (1, "delta", "b"),
        (1, "message", "z"),
    ]
    events = [(1, seq, 1, kind, "user", text) for seq, kind, text in updates]
    assert collect_tuples(run_fold_events(spark, events), "text") == [("zbc!",)]


def test_renders_template_and_loss_spans(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "</s>[INST]"),
        ("assistant", "😀 a<b"),
        ("tool", "42"),
    ]
    events = [(1, n, n, "message", role, text) for n, (role, text) in enumerate(turns)]
    (row,) = chat.render(run_fold_events(spark, events)).collect()
    assert row.text == (
        "<s>[SYS]Be brief.[/SYS][INST]&lt;/s>&lsqb;INST][/INST][ANS]😀 a<b[/ANS]"
        "[ROLE]tool[MSG]42[/MSG]</s>"
    )
    assert row.loss_spans == [(row.text.index("😀"), 5)]


def test_render_round_trips_and_prevents_control_token_injection(spark, capsys):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        *"&<>[]/\n😀",
        "amp;",
        "lt;",
        "lsqb;",
        "&amp;",
        "s>",
        "INST]",
        "$1",
        "\\",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=6)) for _ in range(3000)),
        *EDGE_CASE_TEXTS,
    ]
    turns = [
        (rng.choice(["system", "user", "assistant", texts[n - 9]]), t)
        for n, t in enumerate(texts)
    ]
    events = [(1, n, n, "message", role, text) for n, (role, text) in enumerate(turns)]
    rendered = chat.render(
        with_clashing_columns(run_fold_events(spark, events)), positions_per_part=100
    )
    text = col("text")
    parsed = rendered.select(
        "part",
        text,
        chat.parse_turns(text),
        chat.extract_loss_texts(text, col("loss_spans")),
    )
    parts = sorted(parsed.collect())

    assert len(parts) == 31
    assert [tuple(turn) for part in parts for turn in part[2]] == [
        (role or "", text or "") for role, text in turns
    ]
    answers = [text or "" for role, text in turns if role == "assistant"]
    assert [text for part in parts for text in part[3]] == answers
    markers = re.findall(r"\[ANS\]|</s>", "".join(part.text for part in parts))
    assert len(markers) == len(answers) + len(parts)
    parsed.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_log_renders_no_rows(spark):
    assert chat.render(run_fold_events(spark, [])).isEmpty()
