"""Apply URL allow/block rules to pages and propagate blocks to their aliases.

Redirects and canonical links are edges between URLs of the same page. Their connected components
are the alias classes, which may include URLs that were never fetched.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import map_texts
from blotter.llm.columns import ascii_lower
from blotter.llm.html_links import declared_aliases
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise

ALLOW, BLOCK = "allow", "block"

# Query parameters that only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"


def parse_rules(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Turn lines such as ``block example.com/en/`` into ``verdict``, ``host`` and ``path``."""
    rules = []
    for line in lines:
        verdict, _, pattern = line.partition(" ")
        host, slash, path = pattern.strip().partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"Not a rule: {line!r}")
        rules.append({"verdict": verdict, "host": host, "path": slash + path})
    schema = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirrors: Sequence[str] = ("www", "m"),
) -> DataFrame:
    """Assign a verdict to every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule matches its host and all subdomains by path prefix. The longest matching rule takes
    precedence, and allow wins ties. A page with no matching rule is blocked if a rule blocks one
    of its aliases and no rule allows any. Aliases come from the pages' HTML, from ``redirects``
    (``url``, ``target``), and from stripping a leading host label listed in ``mirrors``. Scheme,
    default port, fragment and tracking parameters are ignored when comparing URLs.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_class``. A URL that
    is null or lacks ``://`` has an empty host and path and a null class, and is allowed. Null HTML
    declares no aliases. Ids are passed through, so they may be duplicated or null. Other input
    columns are ignored.
    """
    edges = materialise(_build_alias_edges(pages, redirects, mirrors))
    all_urls = (
        pages.select("url").union(edges.select("url")).union(edges.select("target"))
    )
    rule_matches = materialise(
        _match_rules(_add_url_components(all_urls).drop("url").distinct(), rules)
    )
    alias_classes = connected_components(
        edges.select(
            _normalise_url(F.col("url")).alias("a"),
            _normalise_url(F.col("target")).alias("b"),
        )
    ).toDF("address", "alias_class")

    def add_alias_class(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, alias_classes, ["address"], "left")
        return joined.withColumn("alias_class", F.coalesce("alias_class", "address"))

    all_blocked = F.every(F.col("verdict") == BLOCK).alias("blocked")
    class_verdicts = (
        add_alias_class(rule_matches).groupBy("alias_class").agg(all_blocked)
    )
    page_verdicts = lookup_join(
        _add_url_components(pages.select("page_id", "url")),
        rule_matches,
        ["address", "host", "path"],
        "left",
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("blocked"), BLOCK), F.lit(ALLOW)
    ).alias("verdict")
    return lookup_join(
        add_alias_class(page_verdicts), class_verdicts, ["alias_class"], "left"
    ).select("page_id", "host", "path", "rule", verdict, "alias_class")


def _host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host."""
    host = F.nullif(F.regexp_replace(_host(url), ":(80|443)$", ""), F.lit(""))
    query = F.regexp_replace(
        F.regexp_extract(url, "://[^?#]*([^#]*)", 1), _TRACKING_PARAM_PATTERN, ""
    )
    path = F.regexp_replace(_path(url), "^/?", "/")
    return F.concat(host, path, F.regexp_replace(query, "[?&]$", ""))


def _add_url_components(df: DataFrame) -> DataFrame:
    url = F.col("url")
    return df.withColumns(
        {"host": _host(url), "path": _path(url), "address": _normalise_url(url)}
    )


def _build_alias_edges(
    pages: DataFrame, redirects: DataFrame | None, mirrors: Sequence[str]
) -> DataFrame:
    """Return (``url``, ``target``) pairs that refer to the same page."""
    candidate_pages = pages.select("html", F.col("url").alias("base"), "url").where(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    edges = map_texts(
        candidate_pages,
        lambda html, base_urls: [
            list(map(declared_aliases, base_urls.to_pylist(), html.to_pylist()))
        ],
        "targets array<string>",
        reads=("html", "base"),
    ).select("url", F.explode("targets").alias("target"))

    subdomain_pattern = r"^([^/?#]*://)([^./?#]+)\.(?=[^./?#]+\.)"
    is_mirror = F.lower(F.regexp_extract("url", subdomain_pattern, 2)).isin(
        list(mirrors)
    )
    stripped_url = F.regexp_replace("url", subdomain_pattern, "$1")
    edges = edges.union(
        pages.select("url").where(is_mirror).select("url", stripped_url)
    )
    return (
        edges if redirects is None else edges.union(redirects.select("url", "target"))
    )


def _match_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rows that match a rule, with the highest-precedence ``rule`` and its ``verdict``.

    Each row is joined on its domain suffixes and on one path prefix per distinct rule length in
    that domain, so a host with many rules costs no more than any other.
    """
    rules = rules.groupBy(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    ).agg(F.some(F.col("verdict") == ALLOW).alias("allows"))
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))

    by_domain = parsed_urls.withColumn("domain", F.explode(F.array_distinct(domains)))
    by_length = lookup_join(by_domain, prefix_lengths, ["domain"])
    by_prefix = by_length.withColumn("prefix", F.explode(prefixes))
    rule = F.concat("domain", "prefix")
    best_match = F.max(F.struct(F.length(rule), "allows", rule.alias("rule")))
    verdict = F.when(best_match["allows"], ALLOW).otherwise(BLOCK)
    return (
        lookup_join(by_prefix, rules, ["domain", "prefix"])
        .groupBy(*parsed_urls.columns)
        .agg(best_match["rule"].alias("rule"), verdict.alias("verdict"))
    )
