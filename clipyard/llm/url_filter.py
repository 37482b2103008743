"""URL filtering by host and path rules, with block decisions propagated to a page's aliases.

URLs linked by redirects or canonical tags serve the same content. They form the connected components of a graph,
and each component shares one decision, so that a blocked page can't pass the filter under another URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.components import connected_components
from clipyard.llm.frames import wrap_rows, checkpoint_and_free_shuffle, unwrap_rows
from clipyard.llm.text import ascii_lower

# Capture groups: scheme, host, path and query.
_URL_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"
_REFRESH_TARGET_PATTERN = r"""(?is)\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, its directly matching `rule`, its `verdict` and `alias_rule`.

    `rules` has host, path and action (allow or block). A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest matching rule wins, and allow wins ties. `aliases` has two columns of URLs
    that serve the same page, such as a crawler's redirects and the output of `extract_aliases`.

    A direct match always takes precedence. Otherwise, an explicit allow on any alias applies first, then a block on
    any alias, then the default; `alias_rule` identifies the inherited rule.

    A null URL or one without `://` has an empty host and path, no aliases, and the default verdict. Duplicate rows
    are preserved. Rules and aliases with nulls are ignored. Input columns named like the added ones are overwritten.
    URLs may have any length, and empty input produces empty output.
    """
    rules = checkpoint_and_free_shuffle(_normalize_rules(rules))
    max_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    edges = aliases.toDF("a", "b")
    components = checkpoint_and_free_shuffle(
        connected_components(
            edges.select(_normalize_url(F.col("a")), _normalize_url(F.col("b")))
        )
    )
    urls = pages.select("url").union(components.select("node")).distinct()
    direct_matches = checkpoint_and_free_shuffle(
        _match_longest_rules(urls, rules, max_labels)
    )

    # 'allow' sorts before 'block', so min() gives it precedence.
    component_rules = (
        components.join(direct_matches, F.col("node") == F.col("url"))
        .groupBy("component")
        .agg(F.min("own").alias("shared"))
    )
    inherited_rules = components.join(
        checkpoint_and_free_shuffle(component_rules), "component"
    ).select("node", "shared")
    url = F.col("url")
    pages_with_rules = (
        wrap_rows(pages, url=url, node=_normalize_url(url))
        .join(direct_matches, "url", "left")
        .join(inherited_rules, "node", "left")
    )
    return unwrap_rows(
        pages_with_rules,
        host=url_host(url),
        path=url_path(url),
        rule=F.col("own.rule"),
        verdict=F.coalesce("own.action", "shared.action", F.lit(default)),
        alias_rule=F.when(F.col("own").isNull(), F.col("shared.rule")),
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract the `url` and `target` of the canonical links and meta refresh redirects in each page's `html`.

    Relative targets are resolved. Tags inside comments and scripts are ignored, as are targets that aren't valid URLs.
    Pages with a null URL or HTML are skipped.
    """
    may_have_aliases = F.col("url").isNotNull() & F.col("html").rlike(
        "(?i)canonical|refresh"
    )
    return (
        pages.filter(may_have_aliases)
        .select("url", "html")
        .mapInArrow(_extract_alias_targets, "url string, target string")
    )


def url_host(url: Column) -> Column:
    """Extract the host, ASCII-lowercased: the text between the first `://` and the next `/`, `?` or `#`."""
    return ascii_lower(_part(url, 2))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to `?` or `#`."""
    return _part(url, 3)


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent requests compare equal; return null if it has no host."""
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        ascii_lower(_part(url, 1)),
        F.lit("://"),
        F.nullif(url_host(url), F.lit("")),
        path,
        _part(url, 4),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    action = F.when(F.col("action").isin("allow", "block"), F.col("action"))
    return rules.dropna(subset=["host", "path", "action"]).select(
        ascii_lower(F.col("host")).alias("suffix"),
        F.col("path").alias("prefix"),
        action.otherwise(
            F.raise_error(F.concat(F.lit("unknown action in a URL rule: "), "action"))
        ).alias("action"),
    )


def _match_longest_rules(
    urls: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return each matched URL's longest rule and its action as `own`. Rule hosts have at most `max_labels` labels."""
    url = F.col("url")
    parsed = urls.select(
        url, url_path(url).alias("path"), F.split(url_host(url), r"\.").alias("labels")
    )
    lengths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    suffixes = F.transform(
        lengths, lambda length: F.array_join(F.slice("labels", -length, length), ".")
    )
    host_matches = parsed.select(
        "url", "path", F.explode(suffixes).alias("suffix")
    ).join(rules, "suffix")
    rule = F.concat("suffix", "prefix").alias("rule")
    longest_match = F.min(
        F.struct((-F.length(rule)).alias("brevity"), "action", rule)
    ).dropFields("brevity")
    return (
        host_matches.filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(longest_match.alias("own"))
    )


class _AliasTagParser(HTMLParser):
    """Collects the target URLs of a page's canonical links and meta refresh tags."""

    def __init__(self) -> None:
        super().__init__()
        self.base = ""
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if match := re.match(
                _REFRESH_TARGET_PATTERN, attributes.get("content", "")
            ):
                self.targets.append(match[1].strip())


def _extract_alias_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"url": pa.string(), "target": pa.string()})
    for batch in batches:
        links = []
        for page in batch.to_pylist():
            parser = _AliasTagParser()
            # The parser raises on some malformed declarations; keep the targets collected before the error.
            with suppress(AssertionError, ValueError):
                parser.feed(page["html"])
            for target in filter(None, parser.targets):
                with suppress(ValueError):
                    links.append(
                        {
                            "url": page["url"],
                            "target": urljoin(
                                urljoin(page["url"], parser.base), target
                            ),
                        }
                    )
        yield pa.RecordBatch.from_pylist(links, schema)
