"""Chat formatting: conversations as marked-up training texts, with the spans to learn from.

Each turn becomes ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break.  Markers inside a text get a backslash, which reading takes
off again, so no text can end its turn or start another.

Texts are assembled by column: the length of every header, text and footer
gives its offset in the output, and numpy copies all of them into one buffer
that Arrow then reads as strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
MARKER = r"<(\\*)\|(im_start|im_end)\|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape_markers(text: pa.Array) -> pa.Array:
    """Put one more backslash into whatever looks like a marker."""
    return pc.replace_substring_regex(text, MARKER, r"<\1\\|\2|>")


def unescape_markers(text: str) -> str:
    return re.sub(r"<\\(\\*)\|(im_start|im_end)\|>", r"<\1|\2|>", text)


def escape_role(role: pa.Array) -> pa.Array:
    """A role on one line: line breaks as ``\\n``, backslashes doubled."""
    return escape_markers(pc.replace_substring(pc.replace_substring(role, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_markers(role))


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all strings and the offset of each, with the end of the last."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = strings.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """All strings of row 0, then row 1 and so on in one buffer, and where each of them starts (with the end)."""
    parts = [_bytes_of(c) for c in columns]
    lengths = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    starts = np.concatenate(([0], np.cumsum(lengths.ravel())))
    out = np.empty(starts[-1], np.uint8)
    for k, (data, offsets) in enumerate(parts):
        goes = np.repeat(starts[k : -1 : len(parts)] - offsets[:-1], lengths[:, k])
        out[goes + np.arange(offsets[0], offsets[-1])] = data[offsets[0] : offsets[-1]]
    return out, starts


def format_turns(conv_id: pa.Array, role: pa.Array, text: pa.Array, learn_from: str) -> pa.RecordBatch:
    """Conversations whose turns are rows in order; a conversation's rows are neighbours."""
    n = len(conv_id)
    same = pc.equal(conv_id.slice(1), conv_id.slice(0, n - 1)).to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], np.flatnonzero(~same) + 1))
    shown = escape_markers(text)
    repeat = lambda s: pa.array([s] * n, pa.string())
    buffer, starts = assemble([repeat(START), escape_role(role), repeat("\n"), shown, repeat(END + "\n")])
    bounds = np.append(starts[:-1:5][first], starts[-1])
    texts = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(buffer))
    # Offsets in characters: bytes that don't continue a character, counted up to each place.
    characters = np.concatenate(([0], np.cumsum((buffer & 0xC0) != 0x80)))
    learned = pc.equal(role, learn_from).to_numpy(zero_copy_only=False)
    conversation = np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))
    zero = characters[bounds[:-1]][conversation]
    spans = pa.StructArray.from_arrays(
        [pa.array((characters[starts[k::5][:n]] - zero)[learned]) for k in (3, 4)], names=["start", "end"]
    )
    counts = np.bincount(conversation[learned], minlength=len(first))
    loss = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([conv_id.take(pa.array(first)), texts, loss], names=["conv_id", "formatted", "loss"])


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row for each conversation: (conv_id, formatted, loss).

    ``loss`` lists the spans, in characters, of the texts of ``learn_from``.
    Turns follow ``turn``, those without one first; equal turns, repeated rows
    among them, all stay, by role and text.  A null role or text is an empty
    one.  Other columns are not looked at.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # rows of the conversation that the next rows may continue
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                last = part.column(0)[len(part) - 1]
                begins = pc.index(part.column(0), last).as_py()
                if begins or (rest and rest[-1].column(0)[0] != last):
                    yield whole([*rest, part.slice(0, begins)])
                    rest = []
                rest.append(part.slice(begins))
        if rest:
            yield whole(rest)

    def whole(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).select(["conv_id", "role", "text"]).combine_chunks()
        return format_turns(*(pa.concat_arrays(c.chunks) for c in table.columns), learn_from)

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(render, f"conv_id {id_type}, formatted string, loss array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn that a formatted text holds."""
    return [(unescape_role(role), unescape_markers(text)) for role, text in TURN.findall(formatted)]


def chat_report(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text and its loss spans."""

    @F.pandas_udf("n_turns long, turns string, learned string")
    def read_back(formatted, loss):
        import pandas as pd

        turns = [read_turns(x) for x in formatted]
        learned = ["".join(unescape_markers(x[s["start"] : s["end"]]) for s in spans) for x, spans in zip(formatted, loss)]
        return pd.DataFrame({"n_turns": map(len, turns), "turns": ["".join(f"{r}\n{t}\n" for r, t in x) for x in turns], "learned": learned})

    done = format_conversations(turns)
    return done.withColumn("read", read_back("formatted", "loss")).select(
        "conv_id",
        F.col("read.n_turns").alias("n_turns"),
        F.sha2("read.turns", 256).alias("turns_sha256"),
        F.length("read.learned").cast("long").alias("loss_chars"),
        F.sha2("read.learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
