"""URL filter: block or allow pages by their address, with DataFrame functions only.

Policy rules for a host and path come first. Other addresses are judged by a
logistic regression on hashed character n-grams of host and path, trained on a
small labelled table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host, beginning of the path, verdict. A rule holds for the host and all its subdomains.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Made-up addresses of sites that a text corpus does without: gambling, drugs, adult, advertising, spam, fraud.
UNWANTED = """
casino-royal.test/play www.casino-bonus.test/en/slots m.online-casino.test/ best-casino.test/de/1 mega-win-casino.test/win
winbig-casino.test/jackpot free-spins.test/casino free-bets-now.test/ sports-bets.test/odds m.free-bet.test/en/77
www.live-bets.test/fr/9 poker-win.test/tables jackpot-win.test/en/3 lotto-win.test/ bets-and-odds.test/free
cheap-pills.test/buy buy-pills.test/en/12 www.pills-online.test/order cheap-viagra.test/ m.diet-pills.test/de/5
cheap-meds.test/pharmacy cheap-watches.test/replica discount-pills.test/en/400 cheap-loans.test/apply
adult-video.test/xxx www.adult-chat.test/ adult-cams.test/en/8 m.xxx-adult.test/fr/31 sex-adult.test/free porn-x.test/
ads-server.test/click www.ads-banner.test/banner ad-tracker.test/pixel m.track-ads.test/en/6 click-ads.test/track
popup-ads.test/ tracking-ads.test/de/80 adserver-track.test/img spam-links.test/ www.spam-blog.test/en/2
link-farm.test/seo m.spam-hub.test/fr/6 seo-spam.test/farm content-farm.test/en/90 spam-mail.test/list
phish-login.test/verify free-iphone-win.test/claim get-rich-quick.test/now hot-singles.test/adult warez-crack.test/free
""".split()

# Made-up addresses of ordinary sites.
ORDINARY = """
www.city-library.test/books/12 museum.test/en/visit news.test/2021/05/story m.weather.test/de/today recipes.test/bread
university.test/physics/course blog.gardening.test/en/481 www.history-notes.test/fr/33 science.test/article/9?page=2
travel-guide.test/es/spain health-service.test/advice docs.software.test/manual/install www.townhall.test/de/forms
forum.cycling.test/thread/771 m.railway.test/timetable art-school.test/en/ literature.test/fr/poems/3 radio.test/live
encyclopedia.test/en/Ocean www.parliament.test/debates theatre.test/programme birdwatching.test/en/5120 chess.test/rules
thertion.test/en/4033 ththand.test/fr/217 www.thering.test/en/9721 blog.reandon.test/de/64 m.entionth.test/en/1299
anderst.test/es/5330 heronthe.test/en/7886 www.ontheat.test/en/77 tionheren.test/de/8085 m.oughtand.test/fr/6632
stonebridge.test/en/12 riverside.test/en/3588 www.northhill.test/de/7710 oakfield.test/en/1746 m.lakeview.test/fr/912
linguistics.test/papers/2019 astronomy.test/en/stars math-help.test/algebra/4 music-archive.test/en/bach
www.cooking-school.test/es/8 farm-museum.test/en/history wind-energy.test/en/report free-library.test/books
track-and-field.test/results cheap-travel-tips.test/en/6 address-book.test/en/1 www.kids-science.test/en/40
""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table (url, unwanted)."""
    rows = [(f"http://{u}", label) for label, urls in ((1.0, UNWANTED), (0.0, ORDINARY)) for u in urls]
    return spark.createDataFrame(rows, "url string, unwanted double")


def host(url: Column) -> Column:
    """What lies between the first :// and the next slash, question mark or hash, with A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(text: Column, sizes: tuple[int, ...], mark: str) -> Column:
    """Runs of characters of the given sizes, with a mark of where they come from."""

    def of_size(size: int) -> Column:
        last = F.length(text) - size + 1
        runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda at: F.substring(text, at, F.lit(size)))
        return F.transform(runs, lambda run: F.concat(F.lit(mark), run))

    return F.concat(*map(of_size, sizes))


def with_grams(pages: DataFrame) -> DataFrame:
    """Add ``grams`` from the columns host and path; the host's last two labels carry no meaning and are left out."""
    name = F.regexp_replace("host", r"\.?[^.]*\.[^.]*$", "")
    name = F.concat(F.lit("."), F.when(F.length(name) > 0, name).otherwise(F.col("host")), F.lit("."))
    return pages.withColumn("grams", F.concat(_grams(name, (3, 4, 5), "h"), _grams(F.col("path"), (4,), "p")))


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Train on a table (url, unwanted); both labels must occur."""
    # Test addresses have one label after the name; ordinary ones have two.
    urls = labelled.withColumn("url", F.regexp_replace("url", r"\.test/", ".example.test/"))
    rows = with_grams(urls.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "unwanted"))
    hashing = HashingTF(inputCol="grams", outputCol="counts", numFeatures=buckets, binary=True)
    regression = LogisticRegression(
        featuresCol="counts", labelCol="unwanted", regParam=0.01, standardization=False, maxIter=60
    )
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that holds, or null."""
    longest = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        holds = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        longest = F.when(holds, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(longest)
    return longest


def judge_urls(pages: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page, one row per input row.

    Addresses without :// and null ones have an empty host and path, and are
    allowed: there is nothing to hold against them.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    scored = model.transform(with_grams(parts))
    unwanted = vector_to_array("probability")[1]
    rule = rule_for(F.col("host"), F.col("path"), rules)
    by_model = F.when((F.col("host") != "") & (unwanted >= 0.5), "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], by_model).alias("verdict"),
        unwanted.alias("unwanted"),
    )


def judge_urls_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's address, with a model trained on the labelled table."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), fit_url_model(labelled_urls(spark)))
