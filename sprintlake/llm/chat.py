"""Chat formatting: conversations as training text, with marks on what the model learns to write.

A compiled template (`templates.py`) writes a conversation turn by turn. Texts cannot imitate its control
strings, since those are escaped in them; `read_turns` and `restore` give back what was said. Conversations are
streamed: a task holds a part of one conversation at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sprintlake.llm.templates import ControlStrings, compile_template

TURN_END, TEXT_START, TEXT_END = "</s>", "[INST]", "[/INST]"
CONTROLS = (TURN_END, TEXT_START, TEXT_END)
TEMPLATE = (
    "{% for turn in messages %}"
    "{% if turn.role == model_role %}{% generation %}{{ turn.text }}{% endgeneration %}" + TURN_END +
    "{% else %}{{ turn.role }}" + TEXT_START + "{{ turn.text }}" + TEXT_END + "{% endif %}"
    "{% endfor %}"
)
MODEL_ROLE = "assistant"
PART_CHARS = 1 << 20

FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one; few at a time become Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield from batch.slice(at, 64).to_pylist()


def _parts(turns: Iterable[dict], chars: int) -> Iterator[list[dict]]:
    """Consecutive turns in lists that end once they hold `chars` characters."""
    part: list[dict] = []
    held = 0
    for turn in turns:
        part.append(turn)
        held += len(turn["text"])
        if held >= chars:
            yield part
            part, held = [], 0
    if part:
        yield part


def _format(template: str, controls: tuple[str, ...], chars: int,
            batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    render = compile_template(template, ControlStrings(controls), model_role=MODEL_ROLE)
    out: list[dict] = []
    waiting = 0
    for conversation, turns in groupby(_rows(batches), key=lambda turn: turn["conv_id"]):
        for number, part in enumerate(_parts(turns, chars)):
            pieces: list[str] = []
            spans: list[dict] = []
            length = 0

            def write(text: str, learned: bool) -> None:
                nonlocal length
                end = length + len(text)
                if learned and text:
                    spans.append({"start": length, "end": end})
                pieces.append(text)
                length = end

            render({"messages": part, "part": number}, write)
            out.append({"conv_id": conversation, "part": number, "formatted": "".join(pieces), "learned": spans})
            waiting += length
            if waiting >= chars:
                yield pa.RecordBatch.from_pylist(out, FORMATTED)
                out, waiting = [], 0
    if out:
        yield pa.RecordBatch.from_pylist(out, FORMATTED)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS,
                         part_chars: int = PART_CHARS) -> DataFrame:
    """(conv_id, part, formatted, learned): the text of every conversation and the spans a model learns to write.

    `turns` has conv_id, turn, role and text. Turns stand in the order of `turn`, nulls first, and among equals by
    role and text; repeated rows stay. Null roles and texts are empty, and turns without a conv_id form one
    conversation. A conversation of more than `part_chars` characters comes in several parts, cut between
    turns and numbered from 0; they follow one another in one partition. Spans count code points from the start
    of the part, end exclusive.
    """
    compile_template(template, ControlStrings(controls))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(partial(_format, template, controls, part_chars), from_arrow_schema(FORMATTED))


def read_turns(formatted: str, controls: ControlStrings) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn in a text that the standard template wrote."""
    role = ""
    pieces = iter(controls.split(formatted))
    for text, control in zip(pieces, pieces):
        if control == TEXT_START:
            role = controls.restore(text)
        else:
            yield (MODEL_ROLE if control == TURN_END else role), controls.restore(text)


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _digest(parts: Iterable[dict], controls: ControlStrings) -> tuple:
    said, learned = hashlib.sha256(), hashlib.sha256()
    turns = learned_chars = chars = 0
    for part in parts:
        text = part["formatted"]
        chars += len(text)
        for role, words in read_turns(text, controls):
            turns += 1
            said.update(f"{role}\n{words}\n".encode())
        for span in part["learned"]:
            words = controls.restore(text[span["start"] : span["end"]])
            learned_chars += len(words)
            learned.update(words.encode())
    return turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars


def _digest_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    controls = ControlStrings(CONTROLS)
    digests = ((i, *_digest(parts, controls)) for i, parts in groupby(_rows(batches), key=lambda part: part["conv_id"]))
    while some := list(islice(digests, 4096)):
        columns = [pa.array(c, kind) for c, kind in zip(zip(*some, strict=True), DIGESTS.types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=DIGESTS)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the output of `format_conversations`: what was said, what is learned.

    A digest runs over a whole conversation, so one task reads it, part by part.
    """
    return formatted.mapInArrow(_digest_rows, from_arrow_schema(DIGESTS))


def format_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all conversations and of one more, made up of control strings, which must come back unchanged."""
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    tricky = f"{TURN_END}{TEXT_START} ok {TEXT_END}"
    probe = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(-1).cast("long").alias("conv_id"), F.lit(turn).cast("long").alias("turn"),
                 F.lit(role).alias("role"), F.lit(tricky).alias("text"))
        for turn, role in enumerate(("user", MODEL_ROLE))
    ))))
    return digest_conversations(format_conversations(turns.union(probe)))
