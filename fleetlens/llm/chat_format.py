"""Chat transcripts as training text with a loss mask, assembled column by column.

Each turn becomes ``<|im_start|>role`` newline ``text<|im_end|>`` newline.  Inside roles and
texts every ``<|`` is written ``<||``, so no text can forge a mark, and reading
back restores it.  For a batch of turns, the lengths of all segments give the
place of each one; all bytes are then copied into one buffer at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"
FORMATTED = "conv_id bigint, part bigint, n_turns bigint, formatted string, loss array<struct<start:bigint,length:bigint>>"


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.fill_null(column, ""), "<|", "<||")


def unescape(text: str) -> str:
    """The text as it was before formatting."""
    return text.replace("<||", "<|")


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column behind one another, and the length of each value."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return content[offsets[0] : offsets[-1]], np.diff(offsets)


def assemble(segments: list[pa.Array | str], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments of each row joined in order, for all rows in one buffer; and the length of each row.

    A segment is a string column, or one string that every row has.
    """
    parts = []
    for s in segments:
        if isinstance(s, str):
            fixed = np.frombuffer(s.encode(), np.uint8)
            parts.append((np.tile(fixed, rows), np.full(rows, fixed.size)))
        else:
            parts.append(_bytes_of(s))
    lengths = np.stack([n for _, n in parts], axis=1)
    starts = (np.cumsum(lengths) - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(lengths.sum(), np.uint8)
    for (content, n), start in zip(parts, starts.T):
        out[np.arange(content.size) + np.repeat(start - (np.cumsum(n) - n), n)] = content
    return out, lengths.sum(axis=1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text of each conversation (columns ``conv_id, turn, role, text``) with the spans that count for the loss.

    Turns are ordered by ``turn``, ties by role and text, nulls first.  A null
    role or text is empty; rows with a null conv_id form one conversation.
    ``loss`` has start and length, in code points of ``formatted``, of every assistant text.

    A conversation is sorted, never gathered: one that runs over several Arrow
    batches gives several rows, numbered by ``part`` and holding whole turns, which
    lie in order in one partition.
    """
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            conv = batch.column(0)
            role = pc.replace_substring(_escaped(batch.column(2)), "\n", "<|n")
            text = _escaped(batch.column(3))
            content, size = assemble([START, role, "\n", text, END, "\n"], n)
            header = pc.utf8_length(role).to_numpy(zero_copy_only=False).astype(np.int64) + len(START) + 1
            chars = pc.utf8_length(text).to_numpy(zero_copy_only=False).astype(np.int64)
            total = header + chars + len(END) + 1

            ids, null = conv.fill_null(0).to_numpy(zero_copy_only=False), conv.is_null().to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (null[1:] != null[:-1])])
            ends = np.r_[first[1:], n]
            of = np.repeat(np.arange(first.size), ends - first)
            before = np.cumsum(total) - total
            start = before - before[first][of] + header

            counted = pc.equal(pc.fill_null(batch.column(2), ""), "assistant").to_numpy(zero_copy_only=False)
            spans = pa.StructArray.from_arrays([pa.array(start[counted]), pa.array(chars[counted])], ["start", "length"])
            loss = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(of, counted, first.size))].astype(np.int32)), spans)

            parts = np.zeros(first.size, np.int64)
            here = (ids[0], null[0])
            part = part + 1 if here == last else 0
            parts[0] = part
            part, last = (part if first.size == 1 else 0), (ids[-1], null[-1])

            edges = np.r_[0, np.cumsum(size)][np.r_[first, n]]
            text_out = pa.LargeStringArray.from_buffers(first.size, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(content))
            yield pa.RecordBatch.from_arrays(
                [conv.take(pa.array(first)), pa.array(parts), pa.array(ends - first), text_out.cast(pa.string()), loss],
                names=["conv_id", "part", "n_turns", "formatted", "loss"],
            )

    return ordered.mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation, as they were before formatting."""
    at = 0
    while at < len(formatted):
        if not formatted.startswith(START, at):
            raise ValueError(f"no turn starts at character {at}")
        line = formatted.index("\n", at)
        end = formatted.index(END, line)
        yield unescape(formatted[at + len(START) : line].replace("<|n", "\n")), unescape(formatted[line + 1 : end])
        at = end + len(END) + 1


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What ``format_conversations`` wrote, read back: one row per conversation with counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text and newline of every turn; ``loss_sha256`` all
    unescaped text under the loss mask.  Parts are read as they come, so only one is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        now: dict = {}

        def finish() -> None:
            if now:
                done.append({**now, "turns_sha256": now["turns_sha256"].hexdigest(), "loss_sha256": now["loss_sha256"].hexdigest()})

        for batch in batches:
            for conv, part, _, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    finish()
                    now = {"conv_id": conv, "n_turns": 0, "turns_sha256": sha256(), "loss_chars": 0, "loss_sha256": sha256(), "formatted_chars": 0}
                for role, said in read_turns(text):
                    now["n_turns"] += 1
                    now["turns_sha256"].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescape(text[span["start"] : span["start"] + span["length"]])
                    now["loss_chars"] += len(said)
                    now["loss_sha256"].update(said.encode())
                now["formatted_chars"] += len(text)
            yield pa.RecordBatch.from_pylist(done, to_arrow_schema(digests))
            done.clear()
        finish()
        yield pa.RecordBatch.from_pylist(done, to_arrow_schema(digests))

    digests = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return formatted.mapInArrow(run, digests)
