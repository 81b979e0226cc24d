"""Conversations as token ids with a loss mask, and back.

Every role and text is encoded alone, so no token reaches over a turn's edge. Reserved ids,
which no text can produce, mark where a turn, its text and its end are. A loss mask covers the
text of the assistant's turns. Control strings of the written form are escaped within texts.
"""
from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplake.llm.frames import rows_to_rows
from oplake.llm.tokens import encoder

TURN, BODY, END = range(3)
WRITTEN = ("### ", ": ", "</turn>\n")
_CONTROL = re.compile(r"\\|### |</turn>")
_ESCAPED = re.compile(r"\\(\\|### |</turn>)")
LEARNED = "assistant"


def escape(text: str) -> str:
    """Put a backslash before every backslash and control string."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(conversations: DataFrame, ranks: str) -> DataFrame:
    """Token ids and loss mask of every turn; a conversation is its turns, one after the other.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``ranks`` is the path of a byte-level BPE vocabulary; the three ids after its last one are
    reserved for marks. Null roles and texts count as empty. Returns one row per input row:
    ``conv_id``, ``turn``, ``ids`` and ``loss``. An empty table gives an empty one.
    """
    vocabulary = conversations.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = encoder(vocabulary.value)
        marks = np.arange(bpe.size, bpe.size + 3, dtype=np.uint32)
        parts, learned, sizes = [], [], []
        for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            own = [marks[TURN:BODY], np.frombuffer(bpe.encode(escape(role or "")), np.uint32), marks[BODY:END],
                   np.frombuffer(bpe.encode(escape(text or "")), np.uint32), marks[END:]]
            parts += own
            learned.append(role == LEARNED)
            sizes.append(sum(map(len, own)))
        ids = np.concatenate(parts)
        learned = np.repeat(learned, sizes)
        opened = np.cumsum((ids == marks[BODY]) & learned) - np.cumsum((ids == marks[END]) & learned)
        loss = (opened > 0) & (ids != marks[BODY])
        cuts = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), batch.column(1).cast(pa.int64()),
             pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32))), pa.ListArray.from_arrays(cuts, pa.array(loss))],
            ["conv_id", "turn", "ids", "loss"])

    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        rows_to_rows(run), "conv_id long, turn long, ids array<int>, loss array<boolean>")


def read_turn(ids: np.ndarray, loss: np.ndarray, bpe) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask and written length of one formatted turn."""
    body = int(np.flatnonzero(ids == bpe.size + BODY)[0])
    role, text = bpe.decode(ids[1:body]), bpe.decode(ids[body + 1:-1])
    return unescape(role), unescape(text), unescape(bpe.decode(ids[loss])), sum(map(len, WRITTEN)) + len(role) + len(text)


def digests(turns: DataFrame, ranks: str) -> DataFrame:
    """What each formatted conversation says when it is read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed of every
    turn), ``loss_chars``, ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    Turns are read back where they are and then stream through in order, so a conversation of any
    length needs no more memory than one turn. Equal turn numbers go by role and text.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = encoder(vocabulary.value)
        turns = [read_turn(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False), bpe)
                 for ids, loss in zip(batch.column(2), batch.column(3), strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([f"{role}\n{text}\n" for role, text, _, _ in turns], pa.string()),
             pa.array([t[2] for t in turns], pa.string()), pa.array([t[3] for t in turns], pa.int64())],
            ["conv_id", "turn", "said", "learned", "written"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def finished() -> tuple:
            return (now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        for batch in batches:
            done = []
            for conv_id, said, learned, written in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != (conv_id,):
                    if state:
                        done.append(finished())
                    now, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(said.encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += written
            yield _rows(done)
        if state:
            yield _rows([finished()])

    said = turns.select("conv_id", "turn", "ids", "loss").mapInArrow(
        rows_to_rows(read), "conv_id long, turn long, said string, learned string, written long")
    return (said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said")
            .select("conv_id", "said", "learned", "written")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long"))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], list(names))
