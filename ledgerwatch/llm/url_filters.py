"""Classify URLs with allow/block rules and propagate blocks to every alias of a blocked page.

Canonical links and redirects form a URL graph whose connected components are the alias groups.
Page HTML is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.llm.expressions import let
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.joins import lookup
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# The maximum number of labels in a domain name, and therefore in a rule's host.
MAX_HOST_LABELS = 127

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that any tags inside them are skipped.
_TAG = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
_CANONICAL = (
    r"(?is)^link(?=.*\srel\s*=\s*[\x22\x27]?canonical\b)"
    r".*?\shref\s*=\s*[\x22\x27]?\s*([^\x22\x27\s]+)"
)
_REFRESH = (
    r"(?is)^meta(?=.*\shttp-equiv\s*=\s*[\x22\x27]?refresh\b)"
    r".*?[;,]\s*url\s*=\s*[\x22\x27]?([^\x22\x27\s]+)"
)


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a small set of rules such as ``("block", "example.org/ads/")``."""
    rows = [(*rule.partition("/"), verdict) for verdict, rule in rules]
    if not all(verdict in (ALLOW, BLOCK) for *_, verdict in rows):
        raise ValueError(f"a verdict is either {ALLOW} or {BLOCK}")
    rows = [
        (host.lower(), slash + path, verdict) for host, slash, path, verdict in rows
    ]
    return create_local_df(
        spark, rows, StructType.fromDDL("host string, path string, verdict string")
    )


def _parse_url(url: str) -> str:
    """Build SQL that parses a URL into host, path and ``address`` (no scheme or fragment)."""
    host, path, query = (
        f"coalesce(regexp_extract({url}, '{_URL}', {n}), '')" for n in (1, 2, 3)
    )
    return let(
        f"""named_struct('host', site, 'path', route, 'address',
            IF(site = '', NULL, concat(site, IF(route = '', '/', route), {query})))""",
        site=f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')",
        route=path,
    )


def _resolve_url(reference: str) -> str:
    """Build SQL that resolves a reference against the parsed page URL in ``place``."""
    normalized_path = """array_join(aggregate(
        slice(split(relative, '/'), 2, length(relative)), CAST(array() AS array<string>),
        (kept, step) -> CASE step
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE array_append(kept, step) END), '/')"""
    base_dir = "left(place.path, length(place.path) - length(substring_index(place.path, '/', -1)))"
    same_host_url = let(
        f"concat('://', place.host, '/', {normalized_path})",
        relative=f"""CASE
            WHEN startswith({reference}, '/') THEN {reference}
            WHEN place.path = '' THEN concat('/', {reference})
            WHEN startswith({reference}, '?') THEN concat(place.path, {reference})
            ELSE concat({base_dir}, {reference}) END""",
    )
    return f"""CASE
        WHEN {reference} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN {reference}
        WHEN startswith({reference}, '//') THEN concat(':', {reference})
        WHEN NOT startswith({reference}, '#') THEN {same_host_url} END"""


def _extract_alias_targets() -> str:
    """Build SQL that extracts the parsed canonical and meta refresh URLs from ``html``."""
    tag_url = (
        f"regexp_extract(tag, r'{_CANONICAL}') || regexp_extract(tag, r'{_REFRESH}')"
    )
    references = f"""array_remove(transform(
        regexp_extract_all(html, r'{_TAG}'), tag -> replace({tag_url}, '&amp;', '&')), '')"""
    return f"transform({references}, ref -> {let(_parse_url('target'), target=_resolve_url('ref'))})"


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its verdict for each distinct matched ``place``."""
    labels = f"sequence(1, least(size(split(place.host, '[.]')), {MAX_HOST_LABELS}))"
    domains = urls.selectExpr(
        "place",
        f"explode(transform({labels}, n -> substring_index(place.host, '.', -n))) AS host",
    )
    rules = rules.select("host", "path", "verdict").filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    matches = lookup(
        domains, rules, "host", "inner", where=F.startswith("place.path", "path")
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("place").agg(F.max(priority).alias("best"))
    return best_matches.select("place", "best.rule", "best.verdict")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of`` per page.

    A rule (``host``, ``path``, ``verdict``) matches by path prefix on its host and all subdomains.
    The longest rule takes precedence, and ties resolve to allow. An unmatched page is blocked if a
    rule blocks one of its aliases, which is reported in ``alias_of``; otherwise it gets
    ``default``. An explicit allow is therefore never overridden, but does not extend to aliases.

    Aliases come from canonical links and meta refresh tags in ``html``, and from ``redirects``
    (``url``, ``target``). They are resolved transitively, including through URLs not in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Null HTML yields
    no links, long HTML is not truncated, and rules containing nulls never match. All rows are
    returned, including duplicates. Other columns are ignored, and empty input yields no rows.
    """
    parsed = pages.selectExpr("page_id", f"{_parse_url('url')} AS place", "html")
    parsed = materialize(
        parsed.selectExpr("page_id", "place", f"{_extract_alias_targets()} AS targets")
    )
    links = parsed.select("place", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.selectExpr(_parse_url("url"), _parse_url("target"))
        )
    links = links.filter("place.address != target.address")

    urls = parsed.select("place").union(
        links.selectExpr("explode(array(place, target))")
    )
    matches = materialize(_match_longest_rules(urls, rules))
    edges = links.selectExpr(
        "place.address AS node", "target.address AS other"
    ).distinct()
    components = connected_components(edges)
    blocked = matches.filter(F.col("verdict") == BLOCK).selectExpr(
        "place.address AS node"
    )
    causes = (
        blocked.join(components, "node")
        .groupBy("component")
        .agg(F.min("node").alias("cause"))
    )
    aliases = components.join(materialize(causes), "component")

    alias_of = F.when(F.isnull("rule"), F.col("cause"))
    verdict = F.coalesce("verdict", F.when(F.isnotnull("cause"), BLOCK), F.lit(default))
    return (
        parsed.join(matches, "place", "left")
        .join(aliases, F.col("place.address") == F.col("node"), "left")
        .withColumns({"verdict": verdict, "alias_of": alias_of})
        .select("page_id", "place.host", "place.path", "rule", "verdict", "alias_of")
    )
