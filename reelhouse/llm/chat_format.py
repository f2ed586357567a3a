"""Conversations as training text, with the parts that a model is to learn, and the way back.

Control strings mark where turns begin and end. Where a text itself holds one,
a backslash after its first character tells them apart: ``</s>`` is written
``<\\/s>``, and ``<\\/s>`` as ``<\\\\/s>``. So the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.chat_template import ChatTemplate
from reelhouse.llm.turns import placed_turns, with_positions
from reelhouse.session import ship_package

# The control string that ends a text, and the role of that text.
ENDS = {"[/INST]": "user", "</s>": "assistant", "<</SYS>>": "system"}
CONTROLS = ("<s>", "<<SYS>>", "[INST]", "[ROLE]", "[/ROLE]", "[/TEXT]", *ENDS)
TEMPLATE = (
    "<s>{% for message in messages %}"
    "{% if message.role == 'system' %}<<SYS>>{{ message.text | escape }}<</SYS>>"
    "{% elif message.role == 'user' %}[INST]{{ message.text | escape }}[/INST]"
    "{% elif message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ message.role | escape }}[/ROLE]{{ message.text | escape }}[/TEXT]{% endif %}"
    "{% endfor %}")
# Turns that are rendered together.
BLOCK = 256

_CONTROL = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """The text without control strings."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in formatted text, which may be any run of whole turns."""
    role = ""
    pieces = _CONTROL.split(formatted)
    for text, control in zip(pieces[::2], pieces[1::2]):
        if control == "[/ROLE]":
            role = unescape(text)
        elif control == "[/TEXT]" or control in ENDS:
            yield ENDS.get(control, role), unescape(text)


def format_conversations(spark: SparkSession, rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Formatted conversations: conv_id, block, text, and ``learn``, the spans of the text that a model is to learn.

    A conversation of over 256 turns has several blocks, which joined in order
    are its text; spans count characters from the start of their block. A null
    text or role is empty, an empty table gives no rows, and repeated rows are
    turns of their own. Rows without a conversation id form one conversation.
    """
    ChatTemplate(template, filters={"escape": escape})  # a faulty template fails here, not in a task
    ship_package(spark)
    turn = F.struct("position", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = (with_positions(placed_turns(spark, rows))
              .groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block"), "n_turns")
              .agg(F.array_sort(F.collect_list(turn)).alias("turns")))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = ChatTemplate(template, filters={"escape": escape})
        for batch in batches:
            found = [compiled.render(r["turns"], r["turns"][0]["position"], r["n_turns"]) for r in batch.to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in learn] for _, learn in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("block"), pa.array([text for text, _ in found], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "block", "text", "learn"])

    key = blocks.schema["conv_id"].dataType.simpleString()
    return blocks.mapInArrow(rendered, f"conv_id {key}, block long, text string, learn array<struct<start: long, end: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read from its formatted text alone.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn;
    ``loss_sha256`` over the texts to learn. A digest takes the bytes of a
    conversation one after the other, so its blocks pass through one task, which
    holds one batch of them at a time.
    """
    key = formatted.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        conv, open_ = None, None

        def closed() -> pa.RecordBatch:
            n, turns, loss_n, loss, size = open_
            return pa.RecordBatch.from_pylist([{
                "conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_n,
                "loss_sha256": loss.hexdigest(), "formatted_chars": size}], schema)

        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()),
                                          ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                          ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            done = []
            for row in batch.to_pylist():
                if open_ is None or row["conv_id"] != conv:
                    if open_:
                        done.append(closed())
                    conv, open_ = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"]):
                    open_[0] += 1
                    open_[1].update(f"{role}\n{text}\n".encode())
                for span in row["learn"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    open_[2] += len(text)
                    open_[3].update(text.encode())
                open_[4] += len(row["text"])
            yield from pa.Table.from_batches(done, schema).combine_chunks().to_batches()
        if open_:
            yield closed()

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block")
            .mapInArrow(digests, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
