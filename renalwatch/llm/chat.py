"""Chat conversations as training text with a loss mask, assembled column by column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is OPEN role MIDDLE text CLOSE.
OPEN, MIDDLE, CLOSE = "<s>", "[INST]", "[/INST]</s>"
#: A control string in a text gets a backslash behind its first character, and so does one that has some already.
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)


def _copy(out: np.ndarray, at: np.ndarray, texts: pa.Array | bytes) -> None:
    """Copy each text to its place in ``out``, all at once by index."""
    if isinstance(texts, bytes):
        out[at[:, None] + np.arange(len(texts))] = np.frombuffer(texts, np.uint8)
        return
    lengths = _lengths(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] > offsets[0]:
        source = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        out[np.repeat(at - (offsets[:-1] - offsets[0]), lengths) + np.arange(len(source))] = source


def _assembled(turns: pa.Table, trained_role: str) -> pa.RecordBatch:
    """One row per conversation; the turns of each stand together."""
    ids = turns["conv_id"].combine_chunks()
    escaped = [
        pc.replace_substring_regex(pc.fill_null(turns[c].combine_chunks(), ""), _CONTROL, r"\1\\\2\3") for c in ("role", "text")
    ]
    role, text = escaped
    role_size, text_size = _lengths(role), _lengths(text)
    size = len(OPEN) + role_size + len(MIDDLE) + text_size + len(CLOSE)
    end = np.cumsum(size)
    role_at = end - size + len(OPEN)
    text_at = role_at + role_size + len(MIDDLE)
    out = np.empty(end[-1], dtype=np.uint8)
    _copy(out, end - size, OPEN.encode())
    _copy(out, role_at, role)
    _copy(out, role_at + role_size, MIDDLE.encode())
    _copy(out, text_at, text)
    _copy(out, end - len(CLOSE), CLOSE.encode())

    key = np.array([-1 if i is None else i for i in ids.to_pylist()])
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.r_[True, (key[1:] != key[:-1]) | (missing[1:] != missing[:-1])]
    (starts,) = np.nonzero(first)
    offsets = np.append((end - size)[starts], end[-1]).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(out))

    # Positions in characters: every byte but those that continue a character counts.
    characters = np.r_[0, np.cumsum((out & 0xC0) != 0x80)]
    own_start = characters[(end - size)[starts]][np.cumsum(first) - 1]
    trained = pc.equal(pc.fill_null(turns["role"].combine_chunks(), ""), trained_role).to_numpy(zero_copy_only=False)
    span = pa.StructArray.from_arrays(
        [pa.array((characters[at] - own_start)[trained]) for at in (text_at, text_at + text_size)], ["start", "end"]
    )
    per_conversation = np.r_[0, np.cumsum(np.add.reduceat(trained.astype(np.int32), starts))].astype(np.int32)
    mask = pa.ListArray.from_arrays(pa.array(per_conversation), span)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(starts)), formatted, mask], ["conv_id", "formatted", "loss_mask"])


def formatted(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Each conversation as one text, its turns in order, with the spans that training learns from.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other
    columns. Returns ``conv_id``, ``formatted`` and ``loss_mask``: start and
    end, in characters, of each text of ``trained_role``. Control strings in
    roles and texts are escaped, so that a text can't open or close a turn;
    ``parsed`` undoes that. NULL roles and texts are empty, rows with a NULL
    turn come first, equal turns are ordered by role and text, and rows with
    a NULL ``conv_id`` form one conversation.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # turns of the conversation that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = batch.column("conv_id")[-1]
            begins = len(batch)
            while begins and batch.column("conv_id")[begins - 1] == last:
                begins -= 1
            if begins or (waiting and waiting[-1].column("conv_id")[-1] != last):
                yield _assembled(pa.Table.from_batches([*waiting, batch.slice(0, begins)], batch.schema), trained_role)
                waiting = []
            waiting.append(batch.slice(begins))
        if waiting:
            yield _assembled(pa.Table.from_batches(waiting), trained_role)

    return (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(assemble, "conv_id long, formatted string, loss_mask array<struct<start: long, end: long>>")
    )


def _plain(text: str) -> str:
    pattern = _ESCAPED.replace("\\", "\\\\")
    return f"regexp_replace({text}, '{pattern}', '$1$2$3')"


def parsed(text_col: str = "formatted") -> Column:
    """The turns of a formatted conversation as an array of role and text, unescaped."""
    turn = f"substring(turn, {len(OPEN) + 1})"
    middle = f"instr({turn}, '{MIDDLE}')"
    role = _plain(f"left({turn}, {middle} - 1)")
    said = _plain(f"substring({turn}, {middle} + {len(MIDDLE)})")
    close = CLOSE.replace("[", r"\\[").replace("]", r"\\]")
    return F.expr(
        f"""transform(filter(split(`{text_col}`, '{close}'), turn -> turn != ''),
        turn -> named_struct('role', {role}, 'text', {said}))"""
    )


def trained_texts(text_col: str = "formatted", mask_col: str = "loss_mask") -> Column:
    """The texts under the loss mask, unescaped."""
    said = _plain(f"substring(`{text_col}`, cast(span.start as int) + 1, cast(span.end - span.start as int))")
    return F.expr(f"transform(`{mask_col}`, span -> {said})")
