"""Chat conversations as training texts with marked turns and a loss mask.

Each turn becomes its role, its text and an end mark.  Turns are formatted in
slices: the lengths of all segments give their offsets, and numpy copies
headers and texts into one buffer, which Arrow then reads as strings.

Texts can't forge a turn: a control string inside a text or role gets a
backslash after its first character, one more than it may have there already,
so reading it back restores every text.

Rows are sorted by conversation and turn in ranges, so a conversation that
holds most rows is spread over many tasks.  It comes out in parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What tokenizers read as control tokens, without the first character, which is < or [ and occurs in none of these.
CONTROL_ENDINGS = ["|im_start|>", "|im_end|>", "|endoftext|>", "s>", "/s>", "INST]", "/INST]"]
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"
#: Bytes of text that are formatted in one go; a longer text is formatted alone.
SLICE_BYTES = 4 << 20
#: Bytes after which a part ends, so that rows stay small; a turn is never cut.
PART_BYTES = 1 << 16
#: Bytes in a row of content that waits for the other parts of its conversation.
PIECE_BYTES = 1 << 14

SPANS = pa.struct([("start", pa.int64()), ("end", pa.int64())])
PART_COLUMNS = "part long, whole boolean, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"

_ENDINGS = "|".join(map(re.escape, CONTROL_ENDINGS))
_CONTROL = rf"([<\[])(\\*(?:{_ENDINGS}))"
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_ENDINGS}))")
_TURN = re.compile(re.escape(TURN_START) + r"([^\n]*)\n(.*?)" + re.escape(TURN_END), re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    """``texts`` without control strings."""
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\\\2")


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def _header(roles: pa.Array) -> pa.Array:
    """The start of each turn; a role stays on one line."""
    one_line = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return pc.binary_join_element_wise(TURN_START, escaped(one_line), "\n", "")


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(header))


def _scatter(out: np.ndarray, texts: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copies each text to its start in ``out``."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    if len(texts) == 1:
        out[starts[0] : starts[0] + len(data)] = data
    else:
        out[np.repeat(starts - offsets[:-1] + offsets[0], lengths) + np.arange(len(data))] = data


def formatted_parts(ids: pa.Array, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Turns in order as parts: the first row of each, whether it is a whole conversation, the text and its loss spans.

    Spans count code points.  The first and last conversation may go on in
    other slices, so their parts don't count as whole.
    """
    learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    heads, texts = _header(roles), escaped(texts)
    end = np.frombuffer(TURN_END.encode(), dtype=np.uint8)

    def laid_out(length) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and starts of head, text and end of each turn, one after the other."""
        lengths = np.stack([length(heads).to_numpy(), length(texts).to_numpy(), np.full(len(texts), len(end))], axis=1).astype(np.int64)
        return lengths, (np.cumsum(lengths) - lengths.ravel()).reshape(-1, 3)

    lengths, starts = laid_out(pc.binary_length)
    buffer = pa.allocate_buffer(int(lengths.sum()))
    out = np.frombuffer(buffer, dtype=np.uint8)
    _scatter(out, heads, starts[:, 0], lengths[:, 0])
    _scatter(out, texts, starts[:, 1], lengths[:, 1])
    out[starts[:, 2:] + np.arange(len(end))] = end

    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    other_conversation = np.append(True, np.diff(codes) != 0)
    first = np.flatnonzero(other_conversation | np.append(True, np.diff(starts[:, 0] // PART_BYTES) != 0))
    whole = other_conversation[first] & np.append(other_conversation[first[1:]], False)
    whole[0] = False
    offsets = np.append(starts[first, 0], len(out)).astype(np.int32)
    parts = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), buffer])

    char_lengths, char_starts = laid_out(pc.utf8_length)
    begins = char_starts[learned, 1] - char_starts[first[np.searchsorted(first, learned, side="right") - 1], 0]
    spans = pa.StructArray.from_arrays([pa.array(begins), pa.array(begins + char_lengths[learned, 1])], fields=list(SPANS))
    return first, whole, parts, pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(first, len(texts))), pa.int32()), spans)


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(id_col, part, whole, formatted, loss_spans): the formatted conversations.

    Most conversations are one row, marked as whole.  Others have several,
    which ``part`` puts in order; no turn is cut.  loss_spans are the places of
    the assistant's texts in ``formatted``, in code points.  Turns that have the same
    number follow each other by role, then text, and null numbers come first.
    Repeated rows are turns of their own; null roles and texts are empty ones.
    Other columns are ignored.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            row = 0
            while row < batch.num_rows:
                done = size[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(size, done + SLICE_BYTES, side="right")))
                rows = batch.slice(row, end - row)
                first, whole, texts, spans = formatted_parts(*rows.columns)
                numbers = pa.array(np.arange(part, part + len(first)))
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(first)), numbers, pa.array(whole), texts, spans], names=names)
                row, part = end, part + len(first)

    names = [id_col, "part", "whole", "formatted", "loss_spans"]
    rows = turns.select(
        F.col(id_col).alias("id"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(turn_col).alias("turn")
    )
    # The beginning of a text is enough to part rows of one turn, and keeps the ranges' limits small.
    ranged = rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("id", "turn", "role", "text")
    return ranged.select("id", "role", "text").mapInArrow(formatted, f"`{id_col}` {turns.schema[id_col].dataType.simpleString()}, {PART_COLUMNS}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation or part."""
    return [(_role(header), unescaped(text)) for header, text in _TURN.findall(formatted)]


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What ``format_conversations`` wrote, read back: one row of counts and digests per conversation.

    turns_sha256 is over role, line break, text and line break of each turn;
    loss_chars and loss_sha256 are over all learned texts, one after the other.
    Whole conversations are digested where they are.  Only the content of the
    others is sent on, in small pieces, which one task hashes as they come.
    """
    id_col = parts.columns[0]
    kind = parts.schema[id_col].dataType.simpleString()
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    counts = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row, (part, whole, text, spans) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                turns = read_turns(text)
                said = "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                learned = "".join(unescaped(text[span["start"] : span["end"]]) for span in spans)
                loss = learned.encode()
                if whole:
                    rows.append(row)
                    out.append((part, 0, None, None, len(turns), hashlib.sha256(said).hexdigest(), len(learned), hashlib.sha256(loss).hexdigest(), len(text)))
                    continue
                for piece, at in enumerate(range(0, max(len(said), len(loss)), PIECE_BYTES)):
                    told = (0, None, 0, None, 0) if piece else (len(turns), None, len(learned), None, len(text))
                    rows.append(row)
                    out.append((part, piece, said[at : at + PIECE_BYTES], loss[at : at + PIECE_BYTES], *told))
            values = [pa.array(column, field.type) for column, field in zip(zip(*out), fields)] if out else [pa.array([], field.type) for field in fields]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *values], names=[id_col, *(f.name for f in fields)])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(of: object, n_turns: int, said, loss_chars: int, loss, formatted_chars: int) -> pa.RecordBatch:
            values = [n_turns, said.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars]
            return pa.RecordBatch.from_arrays([of, *(pa.array([v]) for v in values)], names=[id_col, *columns])

        open_id, state = None, None
        for batch in batches:
            done = batch.column("turns_sha256").is_valid()
            yield batch.filter(done).select([id_col, *columns])
            rest = batch.filter(pc.invert(done))
            for i in range(rest.num_rows):
                of = rest.column(0).slice(i, 1)
                said, loss, n_turns, loss_chars, chars = (rest.column(c)[i].as_py() for c in ("said", "loss", "n_turns", "loss_chars", "formatted_chars"))
                if state is None or not of.equals(open_id):
                    if state:
                        yield row(open_id, *state)
                    open_id, state = of, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1].update(said)
                state[3].update(loss)
                state[0], state[2], state[4] = state[0] + n_turns, state[2] + loss_chars, state[4] + chars
        if state:
            yield row(open_id, *state)

    fields = [
        pa.field("part", pa.int64()), pa.field("piece", pa.int64()), pa.field("said", pa.binary()), pa.field("loss", pa.binary()),
        pa.field("n_turns", pa.int64()), pa.field("turns_sha256", pa.string()), pa.field("loss_chars", pa.int64()),
        pa.field("loss_sha256", pa.string()), pa.field("formatted_chars", pa.int64()),
    ]
    pieces = parts.mapInArrow(read, f"`{id_col}` {kind}, part long, piece long, said binary, loss binary, {counts}")
    return pieces.repartition(id_col).sortWithinPartitions(id_col, "part", "piece").mapInArrow(joined, f"`{id_col}` {kind}, {counts}")
