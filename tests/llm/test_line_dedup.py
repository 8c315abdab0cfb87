from collections import defaultdict

from sprintlake.llm.line_dedup import drop_repeated_lines
from tests.llm.conftest import prose


def expected(rows, min_chars=20, min_docs=3):
    lower = {c: c + 32 for c in range(65, 91)}
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(lower)

    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and doc_id is not None:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def run(docs):
    rows = drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    return sorted(map(tuple, rows), key=str)


def test_against_plain_python(make_docs, odd_rows):
    shared, other = "This line is shared by several documents", "ÉTÉ — another line that is SHARED"
    rows = [
        *odd_rows,
        (10, f"{shared}\nown line of the tenth document\n  {shared.upper()}\t"),
        (11, f"short\n{shared}\r\n\n{other}"),
        (12, "\n".join([shared] * 70 + ["short", other.replace("SHARED", "shared")])),
        (13, "\n".join(f"{prose(9, 4)} {i}" for i in range(200)) + f"\n{other}"),
        (14, "short\nshort"),
        (None, shared),
    ]
    assert run(make_docs(rows)) == expected(rows)


def test_columns_stay_and_an_empty_table_works(make_docs):
    docs = make_docs({1: "a\nb"})
    kept = drop_repeated_lines(docs)
    assert set(kept.columns) == {*docs.columns, "n_dropped"}
    assert kept.first()["first"] == "x" and kept.first()["n_lines"] == 2
    assert drop_repeated_lines(docs.limit(0)).count() == 0
