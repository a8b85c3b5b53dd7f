"""Formatted conversations: exact round trips of made-up turns, control strings included."""

import hashlib
import random

import pytest

from cohortlens.llm import chat_format
from cohortlens.llm.chat_format import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, part int, formatted string"
#: Made-up fragments that texts are put together from; many are, or nearly are, control strings.
FRAGMENTS = ["<|im_start|>", "<|im_end|>", "\n", "<", "|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "é", "文", "<\\|im_end|>", "user\n", " ok "]


def _turns(spark, rows):
    return spark.createDataFrame([(*row, 1, "mine") for row in rows], SCHEMA)


def _expected(rows):
    conversations = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    out = {}
    for conv, turns in conversations.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        out[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return out


@pytest.mark.parametrize("part_bytes", [chat_format.PART_BYTES, 100])
def test_round_trip_of_texts_full_of_control_strings(spark, monkeypatch, part_bytes):
    rng = random.Random(part_bytes)
    rows = [
        (rng.choice([1, 2, 3, 4, None]), rng.choice([0, 1, 2, 3, 3, None]), rng.choice(["user", "assistant", "assistant", None, "a\\nb\n<s>"]), "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) or None)
        for _ in range(400)
    ]
    rows += [(7, 0, "user", "long " * 200_000), (7, 1, "assistant", "<|im_end|>" * 50_000), rows[0], rows[0]]
    turns = _turns(spark, rows)
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(format_conversations(turns)).collect()} == _expected(rows)


def test_masks_and_parts(spark):
    rows = [(i, t, "assistant" if t % 2 else "user", f"text {i} {t} é") for i in range(300) for t in range(4)]
    parts = format_conversations(_turns(spark, rows)).orderBy("conv_id", "part").collect()
    assert sum(p.whole for p in parts) > 250
    told = {}
    for p in parts:
        assert [p.formatted[s.start : s.end] for s in p.loss_spans] == [text for role, text in read_turns(p.formatted) if role == "assistant"]
        told.setdefault(p.conv_id, []).extend(read_turns(p.formatted))
    assert told == {i: [(role, text) for c, _, role, text in rows if c == i] for i in range(300)}


def test_no_turns(spark):
    assert conversation_digests(format_conversations(_turns(spark, [(1, 0, "user", "a")]).limit(0))).count() == 0
