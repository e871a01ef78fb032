"""URL filter: block and allow rules, carried over to a page's other addresses.

A rule names a host with all its subdomains and the start of a path; the longest
fitting rule decides a page. Pages without a rule follow their aliases: addresses
are linked by redirects and canonical links, and each connected component is
blocked if one of its pages is blocked by a rule, unless one is allowed by a rule.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.components import connected_components
from textverdict.llm.storage import stored, table

#: Host, path and verdict of the rules in force.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))


def host_of(url: Column) -> Column:
    """The part up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The part from the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """One spelling for addresses that serve the same page; null without a host.

    Scheme, ``www.`` and ``m.`` hosts, query, fragment, a closing slash and
    ``.html`` make no difference.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=.)", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"(\.html?|/)$", "")))


def resolved(target: Column, base: Column) -> Column:
    """The full address that a link on the page ``base`` names.

    A target without scheme and host is taken from the page's folder, with ``.`` and
    ``..`` followed; one of only a query or fragment is the page itself.
    """
    path = F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    full = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    steps = F.aggregate(
        F.split(F.substring(full, 2, 1 << 30), "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("https:"), target))
            .when(path == "", base)
            .otherwise(F.concat(F.lit("https://"), host_of(base), F.lit("/"), F.array_join(steps, "/"))))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) between addresses that a page's canonical link or refresh redirect names."""
    tag = F.col("html")
    canonical = F.regexp_extract(tag, r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag, r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    named = pages.select("url", F.explode(F.array(canonical, refresh)).alias("to")).where("to != ''")
    return named.select(address(F.col("url")).alias("a"), address(resolved(F.col("to"), F.col("url"))).alias("b"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct url that has one: url, rule, ruled."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = (urls.where("host != ''").select("url", "path", F.explode(parents).alias("rule_host"))
             .join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    return (found.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "ruled")).alias("best"))
            .select("url", "best.rule", "best.ruled"))


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Columns page_id, host, path, rule and verdict for every row of ``pages``.

    ``rules`` has rule_host, rule_path and ruled (``block`` or ``allow``);
    ``redirects`` may add links (a, b) between full urls. Host and path are empty
    where the url is null or has no ``://``; such a page fits no rule and is
    allowed. Repeated rows get equal verdicts; other columns are ignored.
    """
    urls = stored(pages.select("url").distinct()
                  .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          address(F.col("url")).alias("node")), "urls")
    ruled = fitting_rules(urls, rules)
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    components = connected_components(links, "a", "b")
    judged = stored(urls.join(ruled, "url", "left").join(components, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "judged")
    groups = (judged.where("ruled is not null").groupBy("component")
              .agg(F.min("ruled").alias("alias_verdict")))  # "allow" sorts before "block"
    verdicts = judged.join(groups, "component", "left").select(
        "url", "host", "path", "rule", F.coalesce("ruled", "alias_verdict", F.lit("allow")).alias("verdict"))
    return (pages.select("page_id", F.col("url").alias("page_url"))
            .join(verdicts, F.col("page_url").eqNullSafe(F.col("url")), "left")
            .select("page_id", "host", "path", "rule", "verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's address by the rules in force and by its aliases."""
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, ruled string")
    return filter_urls(table(spark, data_dir, "pages"), rules)
