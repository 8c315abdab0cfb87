import pytest

from sprintlake.llm import decontaminate
from sprintlake.llm.decontaminate import drop_leaks, find_leaks, size_partitions
from tests.llm.conftest import prose

ITEMS = {1: prose(21, 15), 2: prose(22, 80), 3: "too short", 4: None, 5: prose(23, 300)}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in ITEMS.items()], "item_id long, text string, words int")


@pytest.fixture(scope="module")
def docs(make_docs, odd_rows):
    words = ITEMS[2].split()
    return make_docs([
        *odd_rows,
        (10, f"{prose(30, 20_000)} {ITEMS[1].upper()}\n{prose(31, 20_000)}"),
        (11, " ".join(words[:66])),  # 62 of 76 shingles
        (12, " ".join(words[:55])),  # 51 of 76 shingles
        (13, f"{ITEMS[5]} {ITEMS[1]}"),
        (14, "too short"),
        (15, " ".join(ITEMS[1].split()[:8])), (16, " ".join(ITEMS[1].split()[8:])),
    ])


FOUND = {10: {1: 1.0}, 11: {2: 62 / 76}, 13: {1: 1.0, 5: 1.0}}


def _by_doc(leaks):
    found = {}
    for r in leaks.collect():
        found.setdefault(r["doc_id"], {})[r["item_id"]] = r["containment"]
    return found


def test_items_are_found_by_containment(docs, benchmark_items):
    found = find_leaks(docs, benchmark_items)
    assert found.columns == [*(c for c in docs.columns if c != "text"), "item_id", "containment"]
    assert _by_doc(found) == FOUND


def test_short_items_are_found_as_exact_sequences(spark, make_docs):
    items = spark.createDataFrame([(1, "Too short"), (2, "Oslo"), (3, "one two three four"), (4, "")], "item_id long, text string")
    texts = make_docs({1: "it is too\nshort for that", 2: "short too", 3: "zero one two three four oslo", 4: "one two three", 5: "too"})
    assert _by_doc(find_leaks(texts, items, short_items=True)) == {1: {1: 1.0}, 3: {2: 1.0, 3: 1.0}}


def test_items_are_partitioned_by_size(benchmark_items):
    assert [p.ids for p in size_partitions(benchmark_items.toArrow())] == [[1], [2], [5]]
    assert [p.ids for p in size_partitions(benchmark_items.toArrow(), short_items=True)] == [[3], [1], [2], [5]]


def test_repeated_items_are_found_each(docs, benchmark_items):
    twice = benchmark_items.union(benchmark_items)
    assert find_leaks(docs, twice).count() == 2 * find_leaks(docs, benchmark_items).count()


def test_parts_of_the_benchmark_give_the_same_result(docs, benchmark_items, monkeypatch):
    monkeypatch.setattr(decontaminate, "PART_BYTES", 1000)
    assert _by_doc(find_leaks(docs, benchmark_items)) == FOUND
    kept = drop_leaks(docs, benchmark_items)
    assert kept.columns == docs.columns
    assert docs.count() - kept.count() == 3
    assert kept.where("doc_id IN (10, 11, 13)").count() == 0


def test_empty_tables(docs, benchmark_items):
    assert drop_leaks(docs, benchmark_items.limit(0)).count() == docs.count()
    assert drop_leaks(docs.limit(0), benchmark_items).count() == 0
    assert find_leaks(docs, benchmark_items.limit(0)).count() == find_leaks(docs.limit(0), benchmark_items).count() == 0
