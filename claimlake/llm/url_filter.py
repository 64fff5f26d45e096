"""Allow or block pages using URL host and path rules. Scales to rule lists of any size.

Reversing domain labels turns subdomain matching into prefix matching: ``net.example.www.`` starts
with ``net.example.``. One prefix sweep finds the rule hosts that match a URL's host or its parent
domains, and a second finds the longest matching path prefix for each of those hosts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.corpus import lower_ascii
from claimlake.llm.prefix_sweep import with_prefix_stack
from claimlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

CRAWL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

PAGE_VERDICTS_SQL = """
    WITH rules(rule_host, rule_path, verdict) AS (VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
    parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule,
        coalesce(verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules
        ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``CRAWL_RULES`` to every page in a corpus folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return apply_url_rules(pages, build_rule_table(spark, CRAWL_RULES))


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small rule-to-verdict mapping."""
    rule_map = F.create_map(
        *(F.lit(text) for pair in verdicts.items() for text in pair)
    )
    exploded_rules = F.explode(rule_map.cast("map<string, string>")).alias(
        "rule", "verdict"
    )
    return spark.range(1, numPartitions=1).select(exploded_rules)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``url``.

    A rule such as ``example.net/en/`` matches that host and its subdomains when the path starts
    with ``/en/``; a rule without a slash matches every path. Hosts are ASCII-lowercased, while
    paths are case-sensitive. The longest matching rule applies, with ties going to the longer host.
    Among rules with the same host and path, ``block`` takes precedence. Rules with nulls are
    ignored.

    An unmatched page gets a null rule and the ``default`` verdict. A URL that is null or lacks
    ``://`` has an empty host and path. Null ids and duplicate rows are preserved, other columns are
    ignored, and either input may be empty.

    Args:
        rules: a DataFrame with ``rule`` and ``verdict`` (``allow`` or ``block``) columns.
    """
    rules = materialize(_parse_rules(rules))
    rule_hosts = rules.select("host").distinct()
    # The row id keeps duplicate rows distinct and lets the sweeps distribute them across tasks.
    urls = materialize(
        _parse_urls(pages).withColumn("row", F.monotonically_increasing_id())
    )
    host_matches = with_prefix_stack(
        urls.withColumn("key", _reversed_host()),
        rule_hosts.select(_reversed_host().alias("key"), F.col("host").alias("entry")),
    )
    cols = urls.columns
    # Pages with no matching host get an empty key, which matches no rule's key.
    candidates = host_matches.select(
        *cols, F.explode_outer("stack").alias("ruled_host")
    ).select(*cols, F.coalesce(_path_key("ruled_host"), F.lit("")).alias("key"))
    path_matches = with_prefix_stack(
        materialize(candidates), rules.select(_path_key("host").alias("key"), "entry")
    )
    best_matches = path_matches.groupBy(*cols).agg(
        F.expr("max(try_element_at(stack, -1)) AS best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return best_matches.select(*cols, "best.rule", verdict.alias("verdict")).drop("row")


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Parse rules into one ``entry`` per ``host`` and ``path``. Greater entries take precedence."""
    host = F.substring_index("rule", "/", 1)
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        F.raise_error(F.concat(F.lit("Neither allow nor block: "), F.col("verdict")))
    )
    entry = F.struct(
        F.length("rule").alias("rule_length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        "rule",
        "verdict",
    )
    path = F.substr("rule", F.length(host) + 1)
    return (
        rules.select("rule", "verdict")
        .dropna()
        .groupBy(lower_ascii(host).alias("host"), path.alias("path"))
        .agg(F.max(entry).alias("entry"))
    )


def _reversed_host() -> Column:
    return F.expr("array_join(reverse(split(host, '[.]')), '.') || '.'")


def _path_key(host_col: str) -> Column:
    """Concatenate ``host_col`` and ``path`` with a separator that cannot appear in a URL's host."""
    return F.concat(F.col(host_col), F.lit("#"), F.col("path"))
