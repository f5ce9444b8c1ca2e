"""Conversations as training text, with the mask of what a model should learn.

The chat template is a black box: a function from messages to text. Each
conversation is rendered turn by turn, and every output is compared with the
one before it. What is new belongs to the newest turn; if the old part has
changed, the template rewrites history and the conversation is marked. A probe
character in place of the newest text shows where the template puts it, so
the mask covers assistant texts exactly, without any markup.

Control strings inside texts are escaped, reversibly, before rendering: a
backslash goes between ``<`` and ``|``. Turns follow their number, then role
and text; a missing number comes first. Null roles and texts count as empty.
Rows without a conversation id are conversations of one turn each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
_PROBE = ""

Template = Callable[[list[dict[str, str]]], str]


def turn_markup(messages: list[dict[str, str]]) -> str:
    """Each turn between a start mark with its role and an end mark."""
    return "".join(f"{START}{m['role']}\n{m['content']}{END}\n" for m in messages)


def escape(text: str) -> str:
    """``text`` without control strings: one backslash more between every ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def render(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """(formatted text, spans of the assistant texts, whether the template rewrites history).

    A span that the template later moved or changed is left out of the mask.
    """
    messages = [{"role": _escape_role(role), "content": escape(text)} for role, text in turns]
    output, rewritten = "", False
    spans: list[tuple[int, int, str]] = []
    for i, message in enumerate(messages):
        before, output = output, template(messages[: i + 1])
        rewritten |= not output.startswith(before)
        if message["role"] == ASSISTANT:
            probe = template([*messages[:i], message | {"content": _PROBE}])
            start = probe.find(_PROBE, len(before) if probe.startswith(before) else 0)
            spans.append((start, start + len(message["content"]), message["content"]))
    return output, [(a, b) for a, b, text in spans if a >= 0 and output[a:b] == text], rewritten


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text in ``turn_markup``."""
    pattern = f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n"
    return [(_unescape_role(role), unescape(text)) for role, text in re.findall(pattern, formatted, re.DOTALL)]


_FORMATTED = "conv_id long, formatted string, loss array<struct<start:int,end:int>>, rewrites_history boolean"


def format_conversations(turns: DataFrame, template: Template = turn_markup) -> DataFrame:
    """(conv_id, formatted, loss, rewrites_history) per conversation of ``turns`` (conv_id, turn, role, text).

    ``loss`` lists the code-point spans of the assistant texts in ``formatted``.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [render([(x["role"], x["text"]) for x in own], template) for own in batch["turns"].to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in x[1]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([x[0] for x in found], pa.string()), pa.array(spans, loss), pa.array([x[2] for x in found], pa.bool_())],
                ["conv_id", "formatted", "loss", "rewrites_history"],
            )

    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"),
    )
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    single = rows.where("conv_id is null").select("conv_id", F.array("row").alias("turns"))
    return grouped.unionByName(single).mapInArrow(formatted, _FORMATTED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    for batch in batches:
        rows = []
        for conv_id, text, loss in zip(batch["conv_id"].to_pylist(), batch["formatted"].to_pylist(), batch["loss"].to_pylist()):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
            read = "".join(f"{role}\n{own}\n" for role, own in turns)
            rows.append((conv_id, len(turns), sha256(read), len(learned), sha256(learned), len(text)))
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Number and hash of the turns and of the text to learn, read back from each formatted conversation."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(_digests, schema)
