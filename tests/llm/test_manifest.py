import hashlib
import zlib

import pytest

from sprintlake.llm import manifest
from sprintlake.llm.manifest import FIELDS, certify, certify_documents, fold_witness
from tests.conftest import data_dir

TYPE = "doc_id long, source string, lang string, n_chars int, text string, tree long, place long, digest string, row int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(leaves):
    """Root of the leaves and for each its siblings, level by level as (before, after), by plain loops."""
    level, where, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, at in enumerate(where):
            run = level[at // 16 * 16 : at // 16 * 16 + 16]
            proofs[leaf].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
            where[leaf] = at // 16
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of all rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    low = {s: grow([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, above = grow([low[s][0] for s in names])
    out = []
    for s, upper in zip(names, above, strict=True):
        for (known, i, leaf), proof in zip(sorted(groups[s]), low[s][1], strict=True):
            out.append((i if known else None, leaf, low[s][0], root, proof + upper))
    return sorted(out, key=str)


def run(spark, rows):
    found = certify(spark.createDataFrame([(*r, 1, 1, "x", 1) for r in rows], TYPE)).collect()
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in found), key=str)


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_against_plain_loops(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 300, "z": 257}
    rows = [(i * 7 % 1009, source, None, i, f"text {i}") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "en", None, None), (5, "a", "en", 1, ""), (5, "a", "en", 1, ""), (6, "b", "fr", 2, "é" * 100_000)]
    assert run(spark, rows) == expected(rows)


def test_one_row_and_none(spark):
    assert run(spark, [(1, "a", None, 1, "x")]) == [(1, leaf := leaf_of((1, "a", None, 1, "x")), leaf, leaf, [])]
    assert run(spark, []) == []


def test_a_witness_fits_only_its_own_leaf(spark):
    rows = spark.createDataFrame([(i, "a", "en", 1, str(i), 1, 1, "x", 1) for i in range(40)], TYPE)
    found = certify(rows)
    assert found.where(fold_witness(found["leaf"], found["witness"]) != found["root"]).isEmpty()
    assert found.where(fold_witness(manifest.F.sha2(found["leaf"], 256), found["witness"]) == found["root"]).isEmpty()


def test_documents_table(spark):
    path = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select(*FIELDS).collect()]
    texts = {r[0]: r for r in rows}
    capitals = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    want = []
    for doc_id, leaf, subroot, root, proof in expected(rows):
        now, text = leaf, texts[doc_id][4]
        if zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
            now = leaf_of((*texts[doc_id][:4], text.translate(capitals)))
        for before, after in proof:
            now = sha(before + now + after)
        digest = sha("".join(before + after for before, after in proof))
        want.append((doc_id, leaf, subroot, root, digest, now, now == root))
    assert sorted(map(tuple, certify_documents(spark, path).collect())) == sorted(want)
