"""Tests for chat event replay and rendering. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from helioframe.llm import chat
from helioframe.llm.tables import CONVERSATIONS
from tests.building import make_df, values
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id int, kind string, role string, text string"


def replay(events):
    """Reference implementation: deduplicate the events, apply them in order and return the final messages."""
    messages = {}
    for conv_id, _, turn, _, kind, role, text in sorted(set(events)):
        message = messages.setdefault((conv_id, turn), {"text": "", "deleted": False})
        message.update(
            role=role,
            void=False,
            text=(message["text"] if kind == "delta" else "") + text,
        )
        if kind != "delta":
            message["deleted"] = kind == "delete"
        for (other_id, other_turn), other in messages.items():
            other["void"] |= (
                kind == "regenerate" and other_id == conv_id and other_turn > turn
            )
    return sorted(
        (*key, m["role"], m["text"])
        for key, m in messages.items()
        if not m["deleted"] and not m["void"]
    )


def parse_rendered_messages(messages_df):
    rendered_df = chat.render_messages(messages_df).orderBy(
        "conv_id", F.asc_nulls_last("part")
    )
    formatted = F.col("formatted")
    parts = rendered_df.select(
        chat.parse_turns(formatted),
        chat.extract_loss_text(formatted, F.col("loss_spans")),
    ).collect()
    return [tuple(turn) for turns, _ in parts for turn in turns], [
        text for _, loss_texts in parts for text in loss_texts
    ]


def test_replays_and_renders_example_event_log(spark):
    log = [
        (1, 0, "message", "user", "Hlelo"),
        (2, 0, "edit", None, "Hello"),
        (3, 1, "delta", "assistant", "No"),
        (4, 2, "message", "user", "Why not?"),
        (5, 1, "regenerate", None, None),
        (6, 1, "delta", None, "Hi "),
        (7, 1, "delta", None, "thére"),
        (7, 1, "delta", None, "thére"),
        (8, 1, "typing", None, "..."),
        (9, 1, None, None, "..."),
    ]
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(7, seq, turn, 0, *rest) for seq, turn, *rest in reversed(log)],
    )
    (row,) = chat.render_messages(
        chat.replay_events(with_clashing_columns(events_df, "section", "history"))
    ).collect()
    assert row.formatted == "### user\nHello</turn>\n### assistant\nHi thére</turn>\n"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hi thére"]


@pytest.mark.parametrize("turns_per_section", [2, 256])
def test_replay_matches_sequential_reference(spark, turns_per_section):
    rng = random.Random(0)
    kinds = rng.choices(chat.EVENT_KINDS, [3, 8, 2, 1, 1], k=1500)
    events = [
        (
            rng.randrange(40),
            seq,
            rng.randrange(9),
            0,
            kind,
            rng.choice(["user", "assistant"]),
            f"{seq};",
        )
        for seq, kind in enumerate(kinds)
    ]
    events += events[:200]
    rng.shuffle(events)
    messages_df = chat.replay_events(
        make_df(spark, EVENTS_SCHEMA, events), turns_per_section
    )
    assert values(messages_df, "section.conv_id", "turn", "role", "text") == replay(
        events
    )


def test_render_escapes_delimiters_and_splits_long_conversations(spark):
    rng, fragments = random.Random(1), [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</turn",
        "\n",
        "b",
        "h",
        "e",
        "n",
        "\U0001f600",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(600)),
    ]
    roles = [
        rng.choice(["assistant", "user", None, "".join(rng.choices(fragments, k=3))])
        for _ in texts
    ]
    turns_df = make_df(
        spark,
        CONVERSATIONS.schema,
        [(1, n, *turn) for n, turn in enumerate(zip(roles, texts, strict=True))],
    )
    messages_df = chat.replay_events(chat.turns_to_events(turns_df))
    expected = [
        (role or "", text or "") for role, text in zip(roles, texts, strict=True)
    ]
    assert parse_rendered_messages(messages_df) == (
        expected,
        [text for role, text in expected if role == "assistant"],
    )
    assert values(chat.render_messages(messages_df), "part") == [0, 1, 2]


def test_preserves_tied_duplicate_and_null_turns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    turns, loss_texts = parse_rendered_messages(
        chat.replay_events(
            chat.turns_to_events(make_df(spark, CONVERSATIONS.schema, rows))
        )
    )
    assert ([text for _, text in turns], loss_texts) == (["a", "a", "b", "last"], [])


def test_splits_many_tied_turns_into_ordered_bounded_sections(uncoalesced):
    tied_turns = [(3, "assistant", f"{i:04}") for i in range(900)] + [
        (3, "user", "same")
    ] * 2500
    ordered_turns = [
        (-1, None, "first"),
        *tied_turns,
        (700, "user", "later"),
        *[(None, "user", "unplaced")] * 300,
    ]
    rows = [(1, 0, "user", "other"), *((None, *turn) for turn in ordered_turns)]
    random.Random(2).shuffle(rows)
    messages_df = chat.replay_events(
        chat.turns_to_events(make_df(uncoalesced, CONVERSATIONS.schema, rows))
    )
    assert parse_rendered_messages(messages_df)[0] == [
        *((role or "", text) for _, role, text in ordered_turns),
        ("user", "other"),
    ]
    assert (
        max(values(messages_df.groupBy("section").count(), "count"))
        == chat.TURNS_PER_SECTION
    )
    partition_ids_df = messages_df.filter("text = 'same'").select(
        F.spark_partition_id().alias("task")
    )
    assert len(set(values(partition_ids_df, "task"))) > 2


def test_replay_sorts_null_seq_first_and_breaks_ties_by_text(spark):
    events = [
        (1, seq, 0, 0, "delta", "user", text)
        for seq, text in [(5, "c"), (5, "b"), (None, "z")]
    ]
    assert values(
        chat.replay_events(make_df(spark, EVENTS_SCHEMA, events)), "text"
    ) == ["zbc"]


def test_numbering_replay_and_rendering_shuffle_text_once(spark, sample_root, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    turns_df = CONVERSATIONS.read(session, str(sample_root / "sf0.001"))
    chat.render_messages(chat.replay_events(chat.turns_to_events(turns_df))).explain()
    plan = capsys.readouterr().out
    plan_through_text_scan, _ = plan.split("text:string>")
    assert (
        plan_through_text_scan.count("FileScan")
        == plan_through_text_scan.count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.render_messages(
            chat.replay_events(make_df(spark, EVENTS_SCHEMA, []))
        ).collect()
        == []
    )
