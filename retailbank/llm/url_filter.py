"""Allow and block decisions for URLs, carried over redirects and canonical links.

A rule names a host and a path prefix and fits the host and its subdomains;
the longest fitting rule decides.  URLs without a fitting rule take the
decision of their aliases: pages tied by redirects or canonical links form a
group, and one blocked address blocks every alias that no rule allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailbank.llm.components import components
from retailbank.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_CANONICAL = r"""(?is)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

_BASE = r"""(?is)<base\s[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host with A to Z in lower case; empty for a null url and one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """What two URLs of one address share: host, path and query; null without a host."""
    host = host_of(url)
    return F.when(host != "", F.concat(host, path_of(url), F.regexp_extract(url, _PARTS, 3)))


def resolved(target: Column, base: Column) -> Column:
    """The whole URL that ``target`` names in a page at ``base``, ``./`` and ``../`` followed; its scheme may differ."""
    path, query = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(\?[^#]*)?", 1)
    folder = F.regexp_extract(path_of(base), r"(?s)^.*/", 0)
    full = F.when(path.startswith("/"), path).when(folder == "", F.concat(F.lit("/"), path)).otherwise(F.concat(folder, path))
    steps = F.split(F.regexp_replace(full, r"/\.\.?\z", "$0/"), "/")
    kept = F.aggregate(
        F.slice(steps, 2, F.size(steps)),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    same_page = F.concat(path_of(base), F.when(query != "", query).otherwise(F.regexp_extract(base, _PARTS, 3)))
    own = F.when(path == "", same_page).otherwise(F.concat(F.lit("/"), F.array_join(kept, "/"), query))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .otherwise(F.concat(F.lit("http://"), host_of(base), own))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Links (src, dst) between addresses: canonical links and refresh redirects found in ``html``.

    A target may be a whole URL or relative to the page, or to the page's
    ``base`` element if it has one.  The few rows with a target are stored
    before they are resolved, so that every page is searched once.
    """
    found = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    targets = pages.select("url", F.regexp_extract("html", _BASE, 1).alias("base"), F.explode(found).alias("target")).where("target <> ''")
    based = stored(targets, "page-targets").withColumn("base", resolved(F.col("base"), F.col("url")))
    return based.select(address_of(F.col("url")).alias("src"), address_of(resolved(F.col("target"), F.col("base"))).alias("dst"))


def fitting_rules(addresses: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` and ``decision`` of the longest rule fitting ``host`` and ``path``; null where none fits.

    ``rules`` holds (decision, host, path prefix).
    """
    best = F.array_max(
        F.array(
            F.lit(None).cast("struct<size:int,rule:string,decision:string>"),
            *(
                F.when(
                    ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
                    F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"), F.lit(decision).alias("decision")),
                )
                for decision, host, path in rules
            ),
        )
    )
    return addresses.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "decision": F.col("_best.decision")}).drop("_best")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``redirects`` may add links (src, dst) between URLs, as a crawler logs
    them.  A fitting rule always decides, so an allowed address stays allowed
    among blocked aliases; without rule or blocked alias a page is allowed.
    Null and broken URLs have an empty host and path and are allowed.
    Blocked components are found from distinct addresses, so repeated pages
    and busy hosts add no work.
    """
    judged = fitting_rules(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address")), rules)
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address_of(F.col("src")).alias("src"), address_of(F.col("dst")).alias("dst")))
    groups = components(links)
    members = fitting_rules(groups.withColumns({"host": F.regexp_extract("node", r"^([^/?]*)", 1), "path": F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1)}), rules)
    blocked = members.where("decision = 'block'").select("component").distinct()
    aliases = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit("block").alias("carried"))
    return judged.join(aliases, "address", "left").select("page_id", "host", "path", "rule", F.coalesce("decision", "carried", F.lit("allow")).alias("verdict"))


#: Decisions on hosts and sections that the page table is judged by.
SECTION_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark, folder: str) -> DataFrame:
    """Verdicts for every row of the ``pages`` table by ``SECTION_RULES``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), SECTION_RULES)
