import pytest

from sprintlake.llm.url_filter import LABELLED_URLS, filter_urls, train_url_model

COLUMNS = "page_id long, url string, host int, rule int, features int, fit int"


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(spark.createDataFrame(list(LABELLED_URLS), "url string, label int"))


def judged(spark, model, urls, **options):
    pages = spark.createDataFrame([(i, u, 1, 1, 1, 1) for i, u in enumerate(urls)], COLUMNS)
    rows = filter_urls(pages, model, **options).orderBy("page_id").collect()
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows]


def test_hosts_paths_and_the_longest_rule(spark, model):
    assert judged(spark, model, [
        "https://WWW.Example.ORG/es/1?x=/en/1#a", "http://example.org/en/17", "http://example.org/en/27",
        "x://a.com/fr/", "x://a.com/fr", "ftp://org", "https://morg/es/", "a://b://c/d",
    ])[:3] == [
        ("www.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/17", "example.org/en/1", "block"),
        ("example.org", "/en/27", "org/", "allow"),
    ]
    rules = [r[2] for r in judged(spark, model, ["x://a.com/fr/", "x://a.com/fr", "ftp://org", "x://org/", "x://morg/es/"])]
    assert rules == ["com/fr/", None, None, "org/", None]


def test_odd_urls(spark, model):
    rows = judged(spark, model, [None, "", "no scheme/at/all", "://", "s://h?q", "line\nbreak://Host\n/p\nq#f"])
    assert [r[:3] for r in rows] == [("", "", None)] * 4 + [("h", "", None), ("host\n", "/p\nq", None)]
    assert {r[3] for r in rows} <= {"allow", "block"}
    assert judged(spark, model, [])[:1] == []


def test_the_model_judges_what_no_rule_fits(spark, model):
    urls = ["https://super-casino-win.test/en/5", "https://www.cheap-pills-now.test/a", "https://library.town.test/en/9",
            "https://blog.history.test/fr/4"]
    assert [r[3] for r in judged(spark, model, urls, rules=())] == ["block", "block", "allow", "allow"]


# Made up for the test: site names of which no word occurs in the training rows.
UNSEEN_BLOCK = ["casinos24", "bettingshop", "gamblers-den", "pornhouse", "viagras", "pharmacies", "adserve", "clickbanners",
                "slotsmania", "loans4you", "datingzone", "keygens"]
UNSEEN_ALLOW = ["gardeners-world", "historians", "librarians", "astronomers", "geologists", "linguists", "orchestras", "riverside",
                "cathedral", "woodworkers", "volcanoes", "grammar"]


def test_sites_without_any_known_word(spark, model):
    known = set("/".join(url for url, _ in LABELLED_URLS).replace("-", "/").replace(".", "/").split("/"))
    assert not known & set("-".join(UNSEEN_BLOCK + UNSEEN_ALLOW).split("-"))
    sites = [(i, f"https://{site}.test/en/7") for i, site in enumerate(UNSEEN_BLOCK + UNSEEN_ALLOW)]
    pages = spark.createDataFrame(sites, "page_id long, url string")
    rows = filter_urls(pages, model, rules=()).orderBy("page_id").collect()
    bad, good = rows[: len(UNSEEN_BLOCK)], rows[len(UNSEEN_BLOCK) :]
    assert {r["verdict"] for r in good} == {"allow"}
    above = [b["block_probability"] > g["block_probability"] for b in bad for g in good]
    assert sum(above) / len(above) >= 0.8
