"""Conversations as training text with a loss mask over what the assistant says.

A turn reads `[role] text</s>` and a line break. Inside roles and texts, the characters that marks are made of get a
backslash before them, so no text can pose as a mark and every text can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>\n"
TURN = re.compile(r"\[((?:[^\\\]]|\\.)*)\] ((?:[^\\<]|\\.)*)</s>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
#: Conversations whose bytes are placed at once.
AT_ONCE = 256
SCHEMA = "conv_id {}, formatted string, loss array<struct<start:bigint,length:bigint>>"


def _escaped(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"([\\\[\]<])", r"\\$1")


def _bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string starts, with the end of the last, and the bytes of all."""
    _, offsets, data = strings.buffers()
    starts = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return starts, np.frombuffer(data, np.uint8) if data else np.array([], np.uint8)


def _place(out: np.ndarray, at: np.ndarray, strings: pa.Array) -> None:
    """Copy each string to its place in `out` in one scatter."""
    starts, data = _bytes(strings)
    sizes = np.diff(starts)
    source = np.arange(starts[0], starts[-1])
    out[source + np.repeat(at - starts[:-1], sizes)] = data[starts[0] : starts[-1]]


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """The formatted text and the loss spans, in characters, of conversations given as lists of escaped turns."""
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False))))
    flat = turns.flatten()
    roles, texts = flat.field("role"), flat.field("text")
    heads = pc.binary_join_element_wise("[", roles, "] ", "")
    tails = pa.array([END] * len(flat), pa.string())
    sizes = np.stack([np.diff(_bytes(x)[0]) for x in (heads, texts, tails)], axis=1)
    places = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(places[-1], np.uint8)
    for k, strings in enumerate((heads, texts, tails)):
        _place(out, places[k:-1:3], strings)
    offsets = pa.py_buffer(places[3 * ends].astype(np.int32))
    formatted = pa.StringArray.from_buffers(len(turns), offsets, pa.py_buffer(out))

    letters = np.stack([pc.utf8_length(x).to_numpy() for x in (heads, texts, tails)], axis=1)
    before = np.concatenate(([0], np.cumsum(letters)))
    first = np.repeat(before[3 * ends[:-1]], np.diff(ends))
    said = np.flatnonzero(pc.equal(roles, "assistant").to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays(
        [pa.array(before[1:-1:3][said] - first[said]), pa.array(letters[said, 1].astype(np.int64))], ["start", "length"]
    )
    return formatted, pa.ListArray.from_arrays(pa.array(np.searchsorted(said, ends), pa.int32()), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            rows = batch.slice(at, AT_ONCE)
            yield pa.RecordBatch.from_arrays([rows["conv_id"], *assemble(rows["turns"])], ["conv_id", "formatted", "loss"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) for conversations given as rows (conv_id, turn, role, text).

    Turns are in the order of `turn`, nulls first, then of role and text; repeated rows stay. Null roles and texts count
    as empty. `loss` has the places of the assistant's texts, still escaped. A conversation becomes one text, so it has
    to fit in memory.
    """
    turn = F.struct("turn", _escaped(F.col("role")).alias("role"), _escaped(F.col("text")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(_format, SCHEMA.format(dict(conversations.dtypes)["conv_id"]))


def restored(text: str) -> str:
    """A role or text without its escapes."""
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation."""
    return [(restored(role), restored(text)) for role, text in TURN.findall(formatted)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist(), strict=True):
            turns = read_turns(formatted)
            said = "".join(restored(formatted[s["start"] : s["start"] + s["length"]]) for s in loss)
            rows.append({
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(said),
                "loss_sha256": hashlib.sha256(said.encode()).hexdigest(),
                "formatted_chars": len(formatted),
            })
        if rows:
            yield pa.RecordBatch.from_pylist(rows).add_column(0, "conv_id", batch["conv_id"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what reads back from formatted conversations: their turns, and the text under the mask."""
    schema = (
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    return formatted.mapInArrow(_digests, schema)
