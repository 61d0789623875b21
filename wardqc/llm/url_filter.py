"""Allow or block web pages by their URL: host rules first, then a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.  Training and scoring use
Spark's DataFrame functions and its machine-learning library only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lengths of the n-grams and number of hash buckets.
LENGTHS, BUCKETS = (3, 4, 5), 1 << 14

#: (verdict, host and path) of the default policy.
DEFAULT_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Well-known hosts of kinds that public filter lists block: advertising and tracking, gambling, file sharing, adult
#: video, mail-order pharmacies, link shorteners and content mills.
BLOCKED_SITES = """
doubleclick.net googlesyndication.com googleadservices.com adnxs.com adsrvr.org adform.net adroll.com advertising.com
taboola.com outbrain.com criteo.com pubmatic.com rubiconproject.com openx.net casalemedia.com smartadserver.com
scorecardresearch.com quantserve.com hotjar.com mixpanel.com popads.net popcash.net propellerads.com exoclick.com
bet365.com betfair.com williamhill.com ladbrokes.com pokerstars.com partypoker.com 888casino.com leovegas.com
draftkings.com fanduel.com unibet.com bwin.com thepiratebay.org 1337x.to rarbg.to yts.mx torrentz2.eu kickasstorrents.to
pornhub.com xvideos.com xhamster.com redtube.com youporn.com canadapharmacy.com northwestpharmacy.com
onlinepharmaciescanada.com canadadrugsdirect.com planetdrugsdirect.com pharmacychecker.com adf.ly bit.ly tinyurl.com ezinearticles.com hubpages.com
""".split()
#: Well-known hosts of reference works, news, teaching, public bodies and software.
ALLOWED_SITES = """
wikipedia.org wiktionary.org britannica.com gutenberg.org archive.org nature.com sciencemag.org plos.org arxiv.org
nytimes.com theguardian.com bbc.co.uk lemonde.fr spiegel.de elpais.com reuters.com apnews.com npr.org economist.com
mit.edu stanford.edu harvard.edu ox.ac.uk cam.ac.uk ethz.ch coursera.org khanacademy.org edx.org nasa.gov noaa.gov
nih.gov cdc.gov who.int europa.eu un.org worldbank.org loc.gov nationalarchives.gov.uk smithsonianmag.com
github.com python.org apache.org debian.org mozilla.org kernel.org stackoverflow.com w3.org ietf.org gnu.org
librarything.com libraryjournal.com openlibrary.org history.com historytoday.com worldhistory.org
allrecipes.com lonelyplanet.com weather.com imdb.com goodreads.com openstreetmap.org metmuseum.org louvre.fr
""".split()
#: Host prefixes and page addresses that every site of the training table gets, so that they tell nothing.
PREFIXES = ("", "www.", "m.", "blog.")
PAGES = ("", "/", "/en/825", "/fr/474.html", "/de/533/", "/es/index.html?page=2", "/article/2021/story.html#top", "/login")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no `://`."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between `^` and `$`, each with a mark of where it comes from."""
    def cut(chars: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(chars) - n)
        grams = F.transform(starts, lambda i: F.concat(F.lit(mark), *(F.get(chars, i + k) for k in range(n))))
        return F.when(F.size(chars) >= n, grams).otherwise(F.array().cast("array<string>"))

    chars = F.array(F.split(F.concat(F.lit("^"), text, F.lit("$")), ""))
    return F.element_at(F.transform(chars, lambda c: F.concat(*(cut(c, n) for n in LENGTHS))), 1)


def with_features(urls: DataFrame) -> DataFrame:
    host, path = url_parts(F.col("url"))
    parts = urls.withColumns({"host": host, "path": path})
    grams = parts.withColumn("grams", F.concat(ngrams(F.col("host"), "h"), ngrams(F.col("path"), "p")))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(grams)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url, label (1: block)."""
    sites = [(s, 1.0) for s in BLOCKED_SITES] + [(s, 0.0) for s in ALLOWED_SITES]
    site = F.inline(F.array(*(F.struct(F.lit(s).alias("site"), F.lit(y).alias("label")) for s, y in sites)))
    table = spark.range(1).select(site)
    for name, values in (("prefix", PREFIXES), ("page", PAGES)):
        table = table.select("*", F.explode(F.array(*map(F.lit, values))).alias(name))
    return table.select(F.concat(F.lit("https://"), "prefix", "site", "page").alias("url"), "label")


def judge_urls(
    pages: DataFrame, labelled: DataFrame | None = None, rules: Iterable[tuple[str, str]] = DEFAULT_RULES,
    id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5,
) -> DataFrame:
    """The verdict on every URL: page_id, host, path, rule, verdict, score.

    A rule covers a host, its subdomains and the paths that start with the
    rule's path; the longest rule wins.  Where none fits, the classifier blocks
    URLs whose `score` (probability of label 1 in `labelled`, a small table of
    url and label) reaches `threshold`.  Null URLs and those without `://` have
    an empty host and path and are judged like any other.  Rows are neither
    merged nor dropped.
    """
    table = labelled_urls(pages.sparkSession) if labelled is None else labelled.select("url", F.col("label").cast("double"))
    model = LogisticRegression(regParam=0.01, maxIter=50, standardization=False).fit(with_features(table.where("url is not null")))
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    scored = model.transform(with_features(urls)).withColumn("score", vector_to_array("probability")[1])
    rule, said = rule_for(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(said, judged).alias("verdict"), "score")
