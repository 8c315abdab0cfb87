import random

import pytest

DOC_COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "id long, size int, position int, first string, family string, n_lines string, score string, cell string"
)


def prose(seed: int, words: int) -> str:
    """Words made up for the tests, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "lo", "mi", "ter", "un", "sed"]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build `documents` rows from {doc_id: text} or (doc_id, text) pairs, with columns whose names an operator may use."""

    def make(rows):
        pairs = rows.items() if isinstance(rows, dict) else rows
        clash = (7, 7, 7, "x", "x", "x", "x", "x")
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), *clash) for i, t in pairs], DOC_COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, a repeated row and a row without an id."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, prose(1, 60_000)), (5, prose(2, 30)), (5, prose(2, 30)),
            (None, prose(3, 30)), (6, "é"), (7, prose(2, 30) + " tail")]
