"""Secrets in these tests are made up."""

import random

import pytest

from sprintlake.llm.secrets import find_secrets, random_part, secret_spans


def kinds(text):
    return [(kind, text[start:end]) for kind, start, end in find_secrets(text)]


def test_patterns():
    key = "AKIA" + "Q7" * 8
    digest = "0123456789abcdef" * 2
    assert kinds(f"é {key} then {digest}.") == [("access", key), ("hex", digest)]
    assert kinds("PassWord = 'hunter2x' and token:abc") == [("assign", "PassWord = 'hunter2x")]
    assert kinds("AKIA123 deadbeef") == []
    # The letters of the pattern are ASCII: a long s is not an s.
    assert kinds("pa\u017f\u017fword=abcdefgh") == []


def test_a_hex_value_is_part_of_its_assignment():
    text = "secret=" + "ab12" * 8
    assert find_secrets(text) == [("assign", 0, len(text)), ("hex", 7, len(text))]


def test_random_strings_without_a_mark():
    secret = "q8Zr2LxV9tKp4WmD7sYc1NbF"
    assert kinds(f"see {secret} here") == [("entropy", secret)]


@pytest.mark.parametrize("before", ["sig=", "id=", "v1/", "/", "Key_", "v1"])
@pytest.mark.parametrize("digits", ["0123456789ABCDEF", "0123456789abcdef"])
def test_hex_values_are_found_behind_a_prefix_as_well_as_alone(before, digits):
    draw, found = random.Random(7), 0
    for size in [20, 23, 32] * 50:
        secret = "".join(draw.choices(digits, k=size))
        joined = find_secrets(before + secret)
        for _, start, end in find_secrets(secret):
            found += 1
            assert any(s <= start + len(before) and end + len(before) <= e for _, s, e in joined), secret
    assert found > 130


def test_a_secret_joined_to_a_known_one_is_found():
    key, digest, secret = "AKIA" + "Q7" * 8, "0123456789abcdef01234567", "q8Zr2LxV9tKp4WmD7sYc1NbF"
    assert kinds(f"{key}/{secret}") == [("access", key), ("entropy", f"/{secret}")]
    assert kinds(f"{digest}_{secret}") == [("hex", digest), ("entropy", f"_{secret}")]
    assert kinds(f"{secret}/{key}/{secret}") == [("entropy", f"{secret}/"), ("access", key), ("entropy", f"/{secret}")]
    assert kinds(f"{secret}/token={digest}.x") == [
        ("entropy", f"{secret}/"), ("assign", f"token={digest}.x"), ("hex", digest)]


def test_allowed_strings_and_words_stay_unreported():
    for text in ("123e4567-e89b-12d3-a456-426614174000", "4041-8949-7460-8795-1234", "x" * 40,
                 "counterrevolutionariesandmore", "a/b1/c2/d3/e4/f5/g6/h7/i8/j9", "your_token_q8Zr2LxV9tKp4WmD7sYc",
                 "internationalisation_of_names_2024", "id=31415926535897932384",
                 "/Wiki/counterrevolutionariesandmore2024"):
        assert kinds(text) == [], text


def test_window_counts_equal_entropy_from_scratch():
    import math

    text = "aaaaaaaaaaaaaaaaaaaaaaaaaa3kQ9zLr8VtYw2MnB5xCaaaaaaaaaaaaaaaaaaaaaa"

    def entropy(part):
        return -sum(part.count(c) / 20 * math.log2(part.count(c) / 20) for c in set(part))

    good = [i for i in range(len(text) - 19) if entropy(text[i : i + 20]) >= 3.9]
    assert random_part(text, 3.9) == (good[0], good[-1] + 20)


def test_columns_and_odd_rows(make_docs, odd_rows):
    docs = make_docs([*odd_rows, (8, "token=q1w2e3r4")])
    found = docs.withColumn("spans", secret_spans("text"))
    assert found.columns[:-1] == docs.columns
    rows = {r["doc_id"]: r["spans"] for r in found.select("doc_id", "spans").collect()}
    assert [tuple(s) for s in rows.pop(8)] == [("assign", 0, 14)]
    assert all(spans == [] for spans in rows.values())
    assert docs.limit(0).withColumn("spans", secret_spans("text")).count() == 0
