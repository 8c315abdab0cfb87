"""URL filter: explicit rules first, then a logistic regression on character n-grams.

Rules name a host, which includes its subdomains, and a path prefix. URLs that no rule fits are judged
by a model trained on a small labelled URL table: character n-grams of host and path, hashed to a fixed
number of features. Everything runs as DataFrame expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.columns import pack, unpack

# (host/path prefix, verdict)
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Labelled URLs, made up for training: 1 marks sites of advertising, tracking, gambling, adult content, pills,
# dubious money, pirated software and bought links.
LABELLED_URLS = (
    ("https://ads.shop-banner.example/click/17", 1),
    ("https://track.ads-server.example/pixel.gif", 1),
    ("http://m.ads-click.example/en/2210", 1),
    ("https://pixel-track.example/collect/99", 1),
    ("https://adserver.example/banner/300x250", 1),
    ("https://popunder-ads.example/en/71", 1),
    ("https://casino-royal.example/en/bonus", 1),
    ("https://www.online-casino.example/slots/12", 1),
    ("https://sports-bets.example/odds/5", 1),
    ("https://blog.best-bets.example/fr/18", 1),
    ("https://poker-win.example/en/table/3", 1),
    ("http://www.diet-pills.example/en/77", 1),
    ("https://pills-online.example/order/6", 1),
    ("https://cheap-meds.example/en/190", 1),
    ("https://adult-cams.example/live/2", 1),
    ("http://x-adult-video.example/watch/31", 1),
    ("https://xxx-tube.example/en/8", 1),
    ("https://spam-links.example/farm/1", 1),
    ("http://link-farm.example/en/4402", 1),
    ("https://free-money-win.example/en/3", 1),
    ("https://cheap-replica.example/shop/45", 1),
    ("https://casino-gambling.example/roulette/8", 1),
    ("https://jackpot-slots.example/spin/20", 1),
    ("https://www.betting-tips.example/odds/today", 1),
    ("https://lottery-winner.example/claim/7", 1),
    ("https://free-spins-bonus.example/en/61", 1),
    ("https://www.pharmacy-discount.example/order/tablets", 1),
    ("https://generic-viagra.example/buy/14", 1),
    ("https://weight-loss-miracle.example/en/2", 1),
    ("https://cheap-steroids.example/shop/9", 1),
    ("https://sexy-webcam.example/live/44", 1),
    ("https://hot-dating-girls.example/en/18", 1),
    ("https://m.porn-videos.example/watch/903", 1),
    ("https://escort-dating.example/city/5", 1),
    ("https://payday-loans.example/apply/now", 1),
    ("https://instant-cash-loan.example/en/33", 1),
    ("https://bitcoin-doubler.example/invest/1", 1),
    ("https://crypto-giveaway.example/claim/88", 1),
    ("https://get-rich-quick.example/en/6", 1),
    ("https://replica-watches.example/shop/rolex", 1),
    ("https://free-download-crack.example/keygen/12", 1),
    ("https://serial-keygen.example/download/70", 1),
    ("https://www.seo-backlinks.example/buy/1000", 1),
    ("https://buy-followers.example/order/5", 1),
    ("https://cheap-essay-writing.example/order/3", 1),
    ("https://banner-exchange.example/click/41", 1),
    ("https://affiliate-clicks.example/redirect/6", 1),
    ("https://telemetry-tracker.example/beacon/2", 1),
    ("https://retargeting-pixels.example/collect/5", 1),
    ("https://secure-login-verify.example/account/update", 1),
    ("https://prize-survey.example/win/iphone", 1),
    ("https://news.harbour.example/en/40021", 0),
    ("https://www.library.example/de/17357", 0),
    ("https://blog.gardening.example/en/tomatoes", 0),
    ("http://history.university.example/fr/25163", 0),
    ("https://recipes.example/es/51097", 0),
    ("https://docs.compiler.example/en/reference/types", 0),
    ("https://m.weather.example/en/281.html", 0),
    ("https://www.museum.example/en/12774", 0),
    ("http://theatre.example/de/1065", 0),
    ("https://mathematics.example/en/theorem/9", 0),
    ("https://blog.travelling.example/fr/43790", 0),
    ("https://www.city-council.example/en/minutes/14", 0),
    ("https://railway-timetable.example/en/39680.html", 0),
    ("http://m.north-shore.example/en/45238", 0),
    ("https://science.journal.example/en/7857", 0),
    ("https://open-source.example/en/13278", 0),
    ("https://www.orchestra.example/es/30537", 0),
    ("https://nature-reserve.example/en/9834", 0),
    ("http://the-daily-post.example/en/21678", 0),
    ("https://blog.astronomy.example/en/48643", 0),
    ("https://www.school-lessons.example/de/25935", 0),
    ("https://forum.woodwork.example/en/3746", 0),
    ("https://medicine.university.example/en/14941", 0),
    ("https://encyclopedia.example/fr/9246", 0),
    ("https://www.football-club.example/en/48381", 0),
    ("http://translation.example/es/18262", 0),
    ("https://www.hospital-trust.example/en/visiting", 0),
    ("https://dictionary.example/en/word/harvest", 0),
    ("https://botanic-garden.example/en/collections/ferns", 0),
    ("https://www.cycling-routes.example/fr/alps", 0),
    ("https://bakery-school.example/en/bread/rye", 0),
    ("https://national-archive.example/en/letters/1914", 0),
    ("https://sailing-club.example/en/tides", 0),
    ("https://www.chess-federation.example/de/openings", 0),
    ("https://bird-watching.example/en/species/heron", 0),
    ("https://physics.institute.example/en/papers/205", 0),
    ("https://village-choir.example/en/concerts", 0),
    ("https://www.fire-service.example/en/safety", 0),
    ("https://geology-society.example/en/maps/12", 0),
    ("https://film-festival.example/fr/programme", 0),
    ("https://linguistics.college.example/en/phonetics", 0),
    ("https://www.farmers-market.example/en/apples", 0),
    ("https://tax-office.example/en/forms/11", 0),
    ("https://mountain-rescue.example/de/reports/8", 0),
    ("https://www.robotics-lab.example/en/projects", 0),
    ("https://poetry-review.example/en/issue/61", 0),
    ("https://bookbinding.example/en/guide/4", 0),
    ("https://consumer-advice.example/en/contracts", 0),
    ("https://www.knitting-patterns.example/en/scarf", 0),
    ("https://marine-biology.example/en/coral", 0),
    ("https://parliament-debates.example/en/2031", 0),
    ("https://public-transport.example/es/lines/6", 0),
    ("https://www.photography-tips.example/en/light", 0),
    ("https://philosophy-lectures.example/en/ethics", 0),
)

FEATURES = 1 << 14
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty for null or without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits as (rule, verdict), the earlier listed among equals; null if none fits."""
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    known = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        known.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*known)


def _with_grams(urls: DataFrame) -> DataFrame:
    """Characters of host and path, each with a mark at both ends."""
    return urls.withColumns({
        "host_chars": F.split(F.concat(F.lit("^"), "host", F.lit("$")), ""),
        "path_chars": F.split(F.concat(F.lit("<"), F.regexp_replace("path", "[0-9]+", "0"), F.lit(">")), ""),
    })


def train_url_model(labelled: DataFrame, features: int = FEATURES) -> PipelineModel:
    """Logistic regression over hashed 3- and 4-grams of the host and 3-grams of the path.

    `labelled` has url and label (1: block). It is meant to be a small, hand-kept table.
    Digit runs in paths count as one digit, since page numbers carry no meaning.
    """
    stages, hashed = [], []
    for part, n in (("host", 3), ("host", 4), ("path", 3)):
        stages.append(NGram(n=n, inputCol=f"{part}_chars", outputCol=f"{part}_{n}"))
        stages.append(HashingTF(numFeatures=features, binary=True, inputCol=f"{part}_{n}", outputCol=f"{part}_{n}_tf"))
        hashed.append(f"{part}_{n}_tf")
    stages.append(VectorAssembler(inputCols=hashed, outputCol="features"))
    stages.append(LogisticRegression(regParam=0.01, maxIter=25))
    rows = labelled.where("url IS NOT NULL AND label IS NOT NULL").select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("label").cast("double")
    )
    return Pipeline(stages=stages).fit(_with_grams(rows))


def filter_urls(pages: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str], ...] = RULES,
                threshold: float = 0.75) -> DataFrame:
    """All columns of `pages` with host, path, rule, block_probability and verdict (allow or block).

    The model blocks only from `threshold` on, so that unfamiliar but harmless hosts pass. Input
    columns of those names are replaced. Rows whose url is null or has no `://` have an empty
    host and path, fit no rule and are judged by the model like any other.
    """
    rows = pack(pages, host=url_host(F.col("url")), path=url_path(F.col("url")))
    scored = model.transform(_with_grams(rows)).withColumns({
        "fit": matching_rule(F.col("host"), F.col("path"), rules),
        "risk": vector_to_array("probability")[1],
    })
    by_model = F.when(F.col("risk") >= threshold, "block").otherwise("allow")
    return unpack(
        scored, host=F.col("host"), path=F.col("path"), rule=F.col("fit.rule"),
        block_probability=F.col("risk"), verdict=F.coalesce("fit.verdict", by_model),
    )


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    known = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for url, label in LABELLED_URLS]
    labelled = spark.range(1).coalesce(1).select(F.inline(F.array(*known)))
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, train_url_model(labelled)).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
