import random
import re
from collections import Counter

import numpy as np
import pytest

from sprintlake.llm import near_dedup
from sprintlake.llm.near_dedup import drop_near_duplicates, estimated_similarity, near_duplicates, registers
from sprintlake.llm.shingles import mix
from tests.llm.conftest import prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """All pairs of ids compared, then the smallest id that links lead to."""
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return Counter((i, len(shingles(t)), None if i is None else find(i), i is None or find(i) == i) for i, t in rows)


def edited(text, changes, seed):
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.random()}"
    return " ".join(words)


def family(first, size, words, most, seed=5):
    base = prose(seed, words)
    return [(first + i, edited(base, i % most, i)) for i in range(size)]


def found(docs):
    return Counter(map(tuple, near_duplicates(docs).collect()))


def test_against_all_pairs(make_docs, odd_rows):
    passage = prose(77, 40)
    rows = [
        *odd_rows, *family(100, 60, 120, 9), *family(200, 20, 12, 3, seed=6), *family(300, 12, 400, 30, seed=7),
        *[(400 + i, f"{prose(400 + i, 60)} {passage}") for i in range(15)],
        (500, "one two"), (501, "ONE\ttwo "), (502, "one two three"), (503, "a b c d e"), (504, "a b c d e f g h"),
        (505, "a b c d e f g"), (506, "one"),
    ]
    assert found(make_docs(rows)) == expected(rows)


def test_large_groups_are_compared_block_by_block(make_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 7)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    rows = family(10, 50, 120, 8)
    assert found(make_docs(rows)) == expected(rows)


def test_drop_keeps_columns_and_rows_without_text(make_docs):
    docs = make_docs([(3, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (4, None), (5, None), (None, "a b c d e f")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 4, 5, None]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "shared"), [(400, 320), (3000, 2700), (3000, 300)])
def test_registers_estimate_similarity(size, shared):
    errors = []
    for seed in range(30):
        values = mix(np.arange(1, 2 * size - shared + 1, dtype=np.uint64) + np.uint64(10_000 * seed))
        a, b = np.sort(values[:size]), np.sort(values[size - shared :])
        equal = np.count_nonzero(registers(a) == registers(b))
        errors.append(estimated_similarity(np.array(equal), np.array(size), np.array(size)) - shared / (2 * size - shared))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06
