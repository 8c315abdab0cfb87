import hashlib

import pytest

from sprintlake.llm.chat import CONTROLS, digest_conversations, format_all, format_conversations, read_turns
from sprintlake.llm.templates import ControlStrings
from tests.conftest import data_dir

TYPE = "conv_id long, turn int, role string, text string, part string, learned int"
# Turns made up for the tests; some imitate the control strings of the template.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "assistant", "again"),
    (2, 0, "user", "[/INST] x </s>[INST]"), (2, 1, "assistant", "<\\/s> [\\INST]</s>"), (2, 2, "tool[INST]", "a\nb"),
    (3, 1, "assistant", None), (3, None, None, None), (3, 1, "assistant", None), (3, 2, "user", "é" * 50_000),
    (None, 0, "assistant", ""), (4, 0, "user", "only"),
]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], TYPE)


def expected(rows):
    out = []
    by_id = {}
    for i, turn, role, text in rows:
        by_id.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    for i, turns in by_id.items():
        said = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        learned = "".join(text for *_, role, text in sorted(turns) if role == "assistant")
        digest = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learned)]
        out.append((i, len(turns), digest[0], len(learned), digest[1]))
    return sorted(out, key=str)


def digests(frame):
    return sorted((tuple(r)[:5] for r in frame.collect()), key=str)


@pytest.mark.parametrize("part_chars", [1, 1 << 20])
def test_what_was_said_comes_back(spark, part_chars):
    formatted = format_conversations(table(spark, TURNS), part_chars=part_chars)
    assert digests(digest_conversations(formatted)) == expected(TURNS)
    parts = [r.part for r in formatted.where("conv_id = 1").collect()]
    assert parts == (list(range(4)) if part_chars == 1 else [0])


def test_text_and_spans(spark):
    row = format_conversations(table(spark, TURNS[:3])).first()
    assert row.formatted == "system[INST]Be brief.[/INST]user[INST]Hi[/INST]Hello</s>"
    assert [row.formatted[s.start : s.end] for s in row.learned] == ["Hello"]
    assert list(read_turns(row.formatted, ControlStrings(CONTROLS))) == [(r, t) for _, _, r, t in TURNS[:3]]


def test_no_turns(spark):
    assert digest_conversations(format_conversations(table(spark, []))).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversations_table(spark, folder):
    path = data_dir(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    probe = "</s>[INST] ok [/INST]"
    found = format_all(spark, path)
    assert digests(found) == expected([*rows, (-1, 0, "user", probe), (-1, 1, "assistant", probe)])
    assert found.columns[-1] == "formatted_chars" and found.where("formatted_chars < loss_chars").isEmpty()
