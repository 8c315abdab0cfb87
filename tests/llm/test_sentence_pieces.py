import itertools
import random

import numpy as np
import pytest

from sprintlake.llm import sentence_pieces
from sprintlake.llm.sentence_pieces import (
    Vocabulary, checked_piece_ids, decode_ids, encode_texts, load_vocabulary, piece_ids, piece_text, stream_ids, tokenizer_file,
)
from tests.llm.conftest import prose

ODD = ["", " ", "  a", "a  b   c ", "▁", "x▁ ▁y", "\0", "é日本語 🎉\n\t", "日本語の文章" * 50, "ab" * 300, "a" * 99, "\r\n\r\n",
       prose(1, 3000)]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_file())


def split(ids, counts):
    ends = np.cumsum(counts)
    return [ids[e - c : e].tolist() for e, c in zip(ends, counts, strict=True)]


def small_vocabulary(blanks_inside=False):
    words = ["▁", "a", "b", "▁a", "ab", "ba", "aab", "bab", "▁ba", "▁▁"] + (["b▁a"] if blanks_inside else [])
    scores = [-3, -2, -2.5, -2.8, -3.1, -3.3, -5.1, -4.9, -4.7, -3.9] + ([-4.0] if blanks_inside else [])
    count = len(words)
    return Vocabulary(words + [f"<0x{b:02X}>" for b in range(256)], np.array(scores + [0.0] * 256),
                      np.arange(count, count + 256), np.arange(count + 256) < count)


def best_score(text, vocabulary):
    """The largest score over all cuts of a short text."""
    text = "▁" + text.replace(" ", "▁")
    best = -np.inf
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
        pieces = [text[a:b] for a, b in itertools.pairwise(places)]
        if all(p in vocabulary.known for p in pieces):
            best = max(best, sum(vocabulary.scores[vocabulary.known[p]] for p in pieces))
    return best


@pytest.mark.parametrize("blanks_inside", [False, True])
def test_no_cut_of_a_short_text_scores_higher(blanks_inside):
    vocabulary, draw = small_vocabulary(blanks_inside), random.Random(2)
    assert vocabulary.meets_at_blanks != blanks_inside
    texts = ["".join(draw.choices("aab ", k=draw.randint(1, 10))) for _ in range(150)]
    for text, ids in zip(texts, split(*encode_texts(texts, vocabulary)), strict=True):
        assert sum(vocabulary.scores[ids]) == pytest.approx(best_score(text, vocabulary)), text


def test_stream_and_batch_agree(vocabulary, monkeypatch):
    texts = [t for t in ODD if t]
    batch = split(*encode_texts(texts, vocabulary))
    monkeypatch.setattr(sentence_pieces, "_LONGEST_STRETCH", 0)
    stream = split(*encode_texts(texts, vocabulary))
    score = [[sum(vocabulary.scores[ids]) for ids in run] for run in (batch, stream)]
    assert score[0] == pytest.approx(score[1])


def test_ids_leave_the_stream_early():
    chars = np.array([ord("a")] * 50_000, dtype=np.uint32)
    ids = stream_ids(chars, small_vocabulary())
    next(ids)
    assert len(ids.gi_frame.f_locals["back"]) < 100


def test_round_trip(vocabulary):
    ids, counts = encode_texts([*ODD, None], vocabulary)
    data, ends = decode_ids(ids, counts, vocabulary)
    assert [data[a:b].tobytes().decode() for a, b in itertools.pairwise(ends)] == [*ODD, ""]


def test_as_good_as_the_library(vocabulary):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_file(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # search for the best score instead of merging pairs
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [prose(i, 8) for i in range(200)]
    for text, ids in zip(texts, split(*encode_texts(texts, vocabulary)), strict=True):
        assert sum(vocabulary.scores[ids]) == sum(vocabulary.scores[library.encode(text)])


def test_columns(make_docs, odd_rows, vocabulary):
    docs = make_docs(odd_rows)
    coded = docs.withColumn("ids", piece_ids("text", vocabulary)).withColumn("again", piece_text("ids", vocabulary))
    rows = coded.select("text", "ids", "again").collect()
    assert all((r["text"] or "") == r["again"] for r in rows) and len(rows) == len(odd_rows)
    checked = docs.select(piece_ids("text", vocabulary).alias("ids"), checked_piece_ids("text", vocabulary).alias("c"))
    assert all(r["c"]["exact"] and r["c"]["ids"] == r["ids"] for r in checked.collect())
    assert docs.limit(0).select(piece_ids("text", vocabulary), checked_piece_ids("text", vocabulary)).count() == 0
