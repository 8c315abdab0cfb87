"""The corpus jobs over whole tables, against plain Python versions of what they promise."""

import base64
import hashlib
import re
from collections import defaultdict

import pytest

from sprintlake.llm.line_dedup import dedup_document_lines
from sprintlake.llm.near_dedup import link_documents
from sprintlake.llm.secrets import scan_documents
from sprintlake.llm.url_filter import RULES, judge_page_urls
from sprintlake.llm.warc import archive_pages
from tests.conftest import data_dir

pytestmark = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").select(*columns).collect()]


def result(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_known_kinds_of_secrets(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    kinds = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
    want = []
    for doc_id, text in table(spark, folder, "documents", "doc_id", "text"):
        found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, right)) in enumerate(kinds.items())
                 for m in pattern.finditer(text or "") if right(m)]
        counts = [sum(i == kind for _, kind, _ in found) for i in range(3)]
        want.append((doc_id, *counts, sha(",".join(span for *_, span in sorted(found)))))
    assert result(scan_documents(spark, data_dir(folder)), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want)


def test_archived_pages(spark, folder):
    pages = {i: (html or "").encode() for i, html in table(spark, folder, "pages", "page_id", "html")}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    want = [(i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
             "response" if last[body] == i else "revisit", None if last[body] == i else last[body]) for i, body in sorted(pages.items())]
    assert result(archive_pages(spark, data_dir(folder)), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_rules_for_urls(spark, folder):
    rows = judge_page_urls(spark, data_dir(folder)).collect()
    urls = dict(table(spark, folder, "pages", "page_id", "url"))
    assert sorted(r.page_id for r in rows) == sorted(urls)
    for r in rows:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
        fits = [(len(rule), rule, verdict) for rule, verdict in RULES for of, _, start in [rule.partition("/")]
                if (host == of or host.endswith(f".{of}")) and path.startswith(f"/{start}")]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_linked_documents(spark, folder):
    sets = {}
    for doc_id, text in table(spark, folder, "documents", "doc_id", "text"):
        words = re.findall(f"[^{SPACE}]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        common = defaultdict(int)
        for shingle in sets[i]:
            for other in holders[shingle]:
                common[other] += 1
            holders[shingle].append(i)
        for other, n in common.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[other]) - n):
                a, b = sorted((root(i), root(other)))
                component[b] = a
    want = [(i, len(s), root(i), root(i) == i) for i, s in sorted(sets.items())]
    assert result(link_documents(spark, data_dir(folder)), "doc_id", "n_shingles", "component_id", "kept") == want


def test_repeated_lines(spark, folder):
    lines = {i: (text or "").split("\n") for i, text in table(spark, folder, "documents", "doc_id", "text")}
    keys = {i: [line.strip(SPACE).translate(LOWER) for line in own] for i, own in lines.items()}
    holders = defaultdict(set)
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    want = []
    for i, own in sorted(lines.items()):
        kept = [line for line, key in zip(own, keys[i], strict=True)
                if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        want.append((i, len(own), len(own) - len(kept), sha("\n".join(kept))))
    assert result(dedup_document_lines(spark, data_dir(folder)), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want
