r"""Rebuild conversations from their event logs and render them for training.

Each event has `conv_id`, `seq`, the `turn` it applies to, `kind`, `role` and `text`:

    open        starts the turn's message, with its role and initial text
    delta       appends streamed text
    edit        replaces the text
    regenerate  discards the text and starts again
    delete      removes the message until it is opened, edited or regenerated again

A turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Backslashes, the pipe in `<|` and
newlines in a role are backslash-escaped, so text cannot inject a special token and rendering is
reversible.

Long conversations are split into parts of `turns_per_part` turns, which separate tasks replay and
render. Concatenating the parts in order gives the full conversation.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tunetally.llm.arrays import split_batches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("open", "regenerate", "edit", "delta", "delete")

_TURN_PATTERN = r"(?s)<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*?)<\|im_end\|>\n"
_PART_KEYS = ["conv_id", "part"]
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay an event log into final messages: `conv_id`, `part`, `turn`, `role` and `text`.

    Events are applied in `seq` order, with ties broken by position in `EVENT_KINDS`, then by text.
    Duplicate events are applied once. Events with a null `conv_id`, `turn` or `seq`, or an unknown
    `kind`, are dropped, as are extra columns. Null text is treated as empty. The role is the latest
    non-null one, or empty if there is none. An empty log returns no rows.
    """
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind"))
    valid_events = (
        events.select("conv_id", "seq", "turn", "kind", "role", "text")
        .dropna(subset=["conv_id", "seq", "turn"])
        .filter(col("kind").isin(*EVENT_KINDS))
        .fillna({"text": ""})
        .withColumn("part", floor(col("turn") / turns_per_part))
        .withColumn(
            "order", struct("seq", precedence.alias("precedence"), "text", "role")
        )
    )
    # Replay and rendering share one shuffle by part; input partitioned by `conv_id` needs none.
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy("turn").rangeBetween(0, 0)
    last_reset = F.max(when(col("kind") != "delta", col("order"))).over(turn_window)
    in_effect = col("in_effect")
    text_chunks = sort_array(collect_list(when(in_effect, col("order"))))["text"]
    latest_role = F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"]
    return (
        valid_events.withColumn(
            "in_effect", coalesce(col("order") >= last_reset, lit(True))
        )
        .distinct()
        .groupBy(*_PART_KEYS, "turn")
        .agg(
            coalesce(latest_role, lit("")).alias("role"),
            array_join(text_chunks, "").alias("text"),
            bool_or(in_effect & (col("kind") == "delete")).alias("deleted"),
        )
        .filter(~col("deleted"))
        .drop("deleted")
    )


def render_conversations(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render replayed messages into `conv_id`, `part`, `formatted` and `loss_mask`.

    The loss mask has one span per `trained_role` message text, given as `start` and `end` code
    point offsets within the part.
    """
    header = concat(lit(TURN_START), _escape("role", r"\\|(?<=<)\||\n"), lit("\n"))
    body = _escape("text", r"\\|(?<=<)\|")
    turns = messages.withColumns({"head": header, "body": body}).withColumn(
        "rendered", concat("head", "body", lit(TURN_END))
    )
    turn_end = F.sum(length("rendered")).over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn")
    )
    body_end = turn_end - len(TURN_END)
    span = struct((body_end - length("body")).alias("start"), body_end.alias("end"))
    sorted_turns = sort_array(collect_list(struct("turn", "rendered")))
    return (
        turns.withColumn("span", when(col("role") == trained_role, span))
        .groupBy(*_PART_KEYS)
        .agg(
            array_join(sorted_turns["rendered"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text back into the original `role` and `text` of each turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), n) for n in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            _unescape(role).alias("role"), _unescape(text).alias("text")
        ),
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return _unescape(formatted.substr(start + 1, end - start))

    return array_join(transform(loss_mask, extract_span), "")


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute the lengths and SHA-256 digests of each.

    `turns_sha256` covers the role and text of each turn, each followed by a newline, and
    `loss_sha256` covers the text in the loss mask. Each part is parsed in its current partition.
    Only hashing is sequential: it streams a conversation's parts through a single task, without
    buffering the whole conversation.
    """
    turns = transform(
        parse_turns("formatted"),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parts = rendered.withColumn("turns", turns).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join("turns", "").alias("transcript"),
        extract_masked_text(col("formatted"), col("loss_mask")).alias("trained"),
        length("formatted").alias("formatted_chars"),
    )
    # Unlike a repartition, a window shuffles only if the parts are not already co-located.
    part_number = row_number().over(Window.partitionBy("conv_id").orderBy("part"))
    return (
        parts.withColumn("number", part_number)
        .sortWithinPartitions("conv_id", "number")
        .drop("part", "number")
        .withColumn("conv_id", col("conv_id").cast("long"))
        .mapInArrow(_digest_batches, _DIGEST_SCHEMA)
    )


def _escape(text: str, pattern: str) -> Column:
    return regexp_replace(text, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in split_batches(batches, "transcript")
        for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows))


def _digest_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["trained"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["trained"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
