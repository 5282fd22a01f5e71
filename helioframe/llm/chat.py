"""Rebuild chat transcripts from event logs and render them for training with a loss mask.

An event has `conv_id`, `seq` (any sortable type), `turn`, `message_id` (identifies a message within a turn),
`kind`, `role` and `text`. Events are applied in `seq` order:

- `message` and `edit` set the message's text, and `delta` appends to it;
- `regenerate` resets the message and invalidates later turns that were last written before it;
- `delete` removes the message, along with any subsequent deltas.

Logs are partitioned by `section`: a whole conversation, or a range of turns in a long one. Replay and rendering share
that single shuffle of the text and use only built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.staging import stage

EVENT_COLUMNS = ("conv_id", "seq", "turn", "message_id", "kind", "role", "text")
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURN_COLUMNS = ("conv_id", "turn", "role", "text")
TURNS_PER_SECTION = 256

# A turn is rendered as "### role\ntext</turn>\n".
TURN_START = "### "
TURN_END = "</turn>\n"
# (control string, escape sequence) pairs. The backslash must come first because the other escapes add backslashes.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", r"\n"))


def escape(text: Column, escapes: tuple[tuple[str, str], ...] = TEXT_ESCAPES) -> Column:
    """Escape the chat template's control strings in `text`."""
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])), escapes, text
    )


def unescape(text: Column) -> Column:
    """Restore the control strings replaced by `escape`."""
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[1]), F.lit(pair[0])),
        reversed(ROLE_ESCAPES),
        text,
    )


def _section_key(turns_per_section: int) -> Column:
    return F.struct("conv_id", F.expr(f"turn DIV {turns_per_section}").alias("part"))


def _preceding_messages_window() -> Window:
    window = Window.partitionBy("section").orderBy(
        F.asc_nulls_last("turn"), "message_id"
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _renumber_turns(turns: DataFrame, batch_size: int) -> DataFrame:
    """Assign each row a unique `turn`, preserving order. Duplicate rows are collapsed into batches for the sort."""
    counts = turns.groupBy(*TURN_COLUMNS).agg(F.count("*").alias("copies"))
    batches = counts.withColumn(
        "lot", F.explode(F.expr(f"sequence(0L, copies - 1, {batch_size})"))
    )
    sorted_batches = batches.orderBy(
        "conv_id", F.asc_nulls_last("turn"), "role", "text", "lot"
    )
    exploded = sorted_batches.withColumn(
        "copy", F.explode(F.expr(f"sequence(1L, least(copies - lot, {batch_size}))"))
    )
    return stage(
        exploded.withColumn("turn", F.monotonically_increasing_id()).select(
            *TURN_COLUMNS
        ),
        "renumbered",
    ).rows


def _split_oversized_sections(turns: DataFrame, turns_per_section: int) -> DataFrame:
    """Renumber conversations where tied turn numbers push a section over `turns_per_section` rows."""
    sizes = turns.groupBy(_section_key(turns_per_section).alias("section")).count()
    oversized = sizes.filter(F.col("count") > turns_per_section).selectExpr(
        "section.conv_id AS crowded_id"
    )
    skewed_ids = stage(oversized.distinct(), "crowded-conversations")
    join_condition = F.expr("conv_id <=> crowded_id")
    if skewed_ids.count == 0:
        return turns
    renumbered = _renumber_turns(
        turns.join(skewed_ids.lookup, join_condition, "left_semi"), turns_per_section
    )
    return turns.join(skewed_ids.lookup, join_condition, "left_anti").union(renumbered)


def turns_to_events(
    turns: DataFrame, turns_per_section: int = TURNS_PER_SECTION
) -> DataFrame:
    """Convert a table of final turns (`conv_id`, `turn`, `role`, `text`) to a log with one `message` event per row.

    Rows with the same turn, including duplicates, remain separate messages, ordered by role and then text. If tied
    or null turns would push a section over `turns_per_section` messages, the conversation is renumbered in that
    same order to stay within the limit. The output is partitioned by section, so `replay_events` with the same
    `turns_per_section` does not shuffle the text again.
    """
    require_columns(turns, TURN_COLUMNS, "conversations")
    section = _section_key(turns_per_section)
    turn_window = Window.partitionBy(section, "turn").orderBy("role", "text")
    partitioned = _split_oversized_sections(
        turns.select(*TURN_COLUMNS), turns_per_section
    ).repartition(section)
    numbered = partitioned.withColumn("message_id", F.row_number().over(turn_window))
    seq = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", "message_id")
    return numbered.withColumns({"seq": seq, "kind": F.lit("message")}).select(
        *EVENT_COLUMNS
    )


def replay_events(
    events: DataFrame, turns_per_section: int = TURNS_PER_SECTION
) -> DataFrame:
    """Replay a log into its final messages: `section` (`conv_id`, `part`), `turn`, `message_id`, `role` and `text`.

    Duplicate events are applied once. Ties on `seq` are broken by kind, role and text, and a null `seq` sorts
    first. Events with a null or unknown kind are ignored. Each message takes the latest non-null role among its
    events; missing roles and texts become empty strings. Null ids and turns are valid keys, and a null turn sorts
    last. Extra columns are ignored, and empty input yields empty output.
    """
    require_columns(events, EVENT_COLUMNS, "chat events")
    section = _section_key(turns_per_section).alias("section")
    log = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        section, *EVENT_COLUMNS[1:]
    )
    regenerated_at = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias(
        "rewound_at"
    )

    history = F.sort_array(
        F.collect_set(F.struct("seq", "kind", "role", "text"))
    ).alias("history")
    messages = log.repartition("section").groupBy("section", "turn", "message_id")
    messages = messages.agg(history, regenerated_at, F.max("seq").alias("written_at"))
    reset_indices = F.transform(
        "history", lambda event, i: F.when(event["kind"] != "delta", i).otherwise(0)
    )
    messages = messages.withColumn(
        "standing",
        F.slice("history", F.array_max(reset_indices) + 1, F.size("history")),
    )

    conv_window = Window.partitionBy("section.conv_id").orderBy(
        F.asc_nulls_last("section.part")
    )
    prior_cutoff = F.max("rewound_at").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    section_cutoffs = (
        log.groupBy("section")
        .agg(regenerated_at)
        .select("section", prior_cutoff.alias("inherited"))
    )
    cutoff_seq = F.greatest(
        F.max("rewound_at").over(_preceding_messages_window()), "inherited"
    )
    joined = messages.join(
        section_cutoffs.filter("inherited IS NOT NULL"), "section", "left"
    )
    joined = joined.withColumn("voided_until", cutoff_seq)
    active = joined.filter(
        "standing[0].kind != 'delete' AND (voided_until IS NULL OR written_at >= voided_until)"
    )
    role = F.coalesce(
        F.try_element_at(F.array_compact("history.role"), F.lit(-1)), F.lit("")
    )
    text = F.array_join("standing.text", "")
    return active.select(
        "section", "turn", "message_id", role.alias("role"), text.alias("text")
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render `replay_events` output as one row per section: `conv_id`, `part`, `formatted` and `loss_spans`.

    Concatenating the parts in order, null part last, gives the full conversation. Each span (`start`, `end`) holds
    0-based code point offsets within its part and covers the escaped text of one `trained_role` message.
    """
    header = F.concat(
        F.lit(TURN_START), escape(F.col("role"), ROLE_ESCAPES), F.lit("\n")
    )
    turns = messages.withColumn(
        "rendered", F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    ).drop("text")
    offset = F.coalesce(
        F.sum(F.length("rendered")).over(_preceding_messages_window()), F.lit(0)
    ).cast("int")
    span = F.struct(
        (F.col("offset") + F.length(header)).alias("start"),
        (F.col("offset") + F.length("rendered") - len(TURN_END)).alias("end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("offset", "rendered")))
    sections = turns.withColumn("offset", offset).groupBy("section")
    return sections.agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    ).select("section.*", "formatted", "loss_spans")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of unescaped (`role`, `text`) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        lines = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            unescape(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, i.e. the text the model is trained on."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
