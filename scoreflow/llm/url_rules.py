"""Allow or block urls by host and path rules, and carry the decisions over to aliases.

Urls that redirect to each other or name each other as canonical form one
component. A url without a rule of its own takes over what its component's
urls were told, and an explicit allow goes before a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.components import connected_components
from scoreflow.llm.tables import read, stored

# (host, path, verdict): a rule holds for the host and its subdomains, for paths that start so.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From behind the host to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, told) of the longest rule that fits each distinct ``url``; only urls that a rule fits.

    Every ending of the host at a dot looks up the rules of that host. Of
    rules of equal length an allow wins.
    """
    labels = F.split(F.col("host"), r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = urls.select("url").distinct().withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    met = asked.select("url", "path", F.explode(endings).alias("rule_host")).join(rules, "rule_host")
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("told") == "allow").alias("allows"), rule.alias("rule"), "told"))
    return met.where(F.startswith("path", "rule_path")).groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.told")


def _without_dots(path: Column) -> Column:
    """A path from the root on, with its ``.`` and ``..`` parts carried out."""

    def step(parts: Column, part: Column) -> Column:
        up = F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", parts).otherwise(F.array_append(parts, part))

    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    return F.concat(F.array_join(parts, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def _absolute(link: Column, url: Column) -> Column:
    """A link as a full url, read from the page's own ``url``; null if that has no host."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    path, behind = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)", 1))
    query = F.when(link.startswith("#"), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)).otherwise("")
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(site == "", F.lit(None))
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(path == "", F.concat(site, path_of(url), query, link))
        .otherwise(F.concat(site, _without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), behind))
    )


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(u, v): pages and the urls that they redirect to or name as canonical in their html."""
    html, url = F.col(html_col), F.col(url_col)
    quoted = r"""\s*=\s*["']?"""
    canonical = F.regexp_extract(html, rf"(?is)<link\b(?=[^>]*\brel{quoted}canonical\b)[^>]*\bhref{quoted}([^\s\"'>]+)", 1)
    refresh = F.regexp_extract(html, rf"(?is)<meta\b(?=[^>]*\bhttp-equiv{quoted}refresh\b)[^>]*\burl{quoted}([^\s\"'>]+)", 1)
    links = pages.select(url.alias("u"), F.explode(F.array(canonical, refresh)).alias("link")).where("link != ''")
    return links.select("u", _absolute(F.replace("link", F.lit("&amp;"), F.lit("&")), F.col("u")).alias("v")).where("v IS NOT NULL")


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``rule_host``, ``rule_path`` and ``told`` (allow or block),
    ``links`` the pairs ``u``, ``v`` of urls that stand for each other; both
    may be empty. A url with a fitting rule gets that rule's verdict. Any other
    is allowed if its component has an explicitly allowed url, else blocked if
    it has a blocked one, else allowed. Null urls have no host and are allowed.
    """
    groups = stored(connected_components(links), "aliases")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"))
    told = stored(judge(rows.select("url").unionByName(groups.select(F.col("node").alias("url"))), rules), "told")
    shared = groups.join(told, F.col("node") == F.col("url")).groupBy("component").agg(F.min("told").alias("told"))
    inherited = groups.join(shared, "component").select(F.col("node").alias("url"), F.col("told").alias("inherited"))
    return rows.join(told, "url", "left").join(inherited, "url", "left").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.coalesce("told", "inherited", F.lit("allow")).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all ``pages`` the url rules allow, with aliases taken from the pages' own html."""
    pages = read(spark, folder, "pages")
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, told string")
    return filter_urls(pages, rules, alias_links(pages))
