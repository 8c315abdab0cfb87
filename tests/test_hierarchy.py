"""Parent chains on small hand-made link sets, including cycles and dangling parents."""

import pytest

from sprintlake.plans.hierarchy import root_ancestors


def brute(links):
    out = {}
    ids = set(links)
    for t in links:
        chain = [t]
        while True:
            p = links[chain[-1]]
            if p == "Undefined":
                stop = "root"
                break
            if p not in ids:
                stop = "dangling"
                break
            if p in chain:
                stop = "cycle"
                break
            chain.append(p)
        out[t] = (chain[-1], len(chain) - 1, stop)
    return out


CASES = {
    "chain": {"a": "Undefined", "b": "a", "c": "b", "d": "c", "e": "d"},
    "dangling": {"a": "zz", "b": "a", "c": "b"},
    "self_loop": {"a": "a", "b": "a"},
    "cycle_with_tails": {"a": "b", "b": "c", "c": "a", "d": "a", "e": "d", "f": "e", "x": "Undefined"},
    "two_cycles": {"a": "b", "b": "a", "c": "d", "d": "e", "e": "c", "f": "c", "g": "f", "h": "g", "i": "h"},
    "long_chain": {f"n{i}": (f"n{i - 1}" if i else "Undefined") for i in range(40)},
}


@pytest.mark.parametrize("name", list(CASES))
def test_root_ancestors_match_brute_force(spark, name):
    links = CASES[name]
    df = spark.createDataFrame(list(links.items()), "TCK_ID string, PRN_ID string")
    got = {r["TCK_ID"]: (r["root_id"], r["depth"], r["stop"]) for r in root_ancestors(df).collect()}
    assert got == brute(links)
