"""Allow or block URLs by explicit rules, falling back to link-based host reputation.

Trust propagates from trusted hosts along outgoing links, as in TrustRank (Gyongyi et al., 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj,
2006). Both are personalised PageRank scores over the host graph.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.joins import skew_aware_lookup_join
from fleetloom.sources.scratch import materialise, tidy

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Comments and scripts also match, with an empty capture group, so links inside them are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


class Rule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's display name in results, such as ``example.org/es/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    *,
    min_distrust: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify ``pages`` (url, html), adding host, path, rule, verdict, trust, distrust, host_pages.

    The longest matching rule applies, and block rules take precedence on ties. A URL that matches
    no rule is blocked if its host's distrust is at least ``min_distrust`` and exceeds its trust.
    A host is a seed if the rules give a majority of its pages the same verdict, or if it appears
    in ``seeds`` (host, verdict), which can be any size. Scores are underestimated by at most
    ``tolerance``, which should be well below ``min_distrust``.

    A null URL, or one without ``://``, gets an empty host and path, is excluded from the graph and
    is allowed. Null or empty pages have no links. Duplicate rows are each counted and get the same
    verdict. Empty input produces empty output.
    """
    parsed_pages = _apply_rules(pages, rules)
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    hosts = materialise(
        parsed_pages.groupBy("host").agg(
            F.count("*").alias("host_pages"), *verdict_counts
        )
    )
    half = F.col("host_pages") / 2
    majority = F.when(F.col(ALLOW) > half, ALLOW).when(F.col(BLOCK) > half, BLOCK)
    all_seeds = hosts.select("host", majority.alias("verdict"))
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(_ascii_lower(F.col("host")), "verdict")
        )

    scores = propagate(count_host_links(parsed_pages), all_seeds, damping, tolerance)
    reputation = materialise(
        hosts.drop(ALLOW, BLOCK).join(scores, "host", "left").fillna(0.0)
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    parsed_pages = parsed_pages.drop("host_pages", "trust", "distrust")
    scored_pages = skew_aware_lookup_join(
        parsed_pages, reputation, ["host"], weight="host_pages"
    )
    graph_verdict = F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    return scored_pages.withColumn("verdict", F.coalesce("verdict", graph_verdict))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return (
        pages.withColumn("host", _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)))
        .withColumn("path", F.regexp_extract(url, _URL_PATTERN, 2))
        .withColumns({"rule": best_match[0], "verdict": best_match[1]})
    )


def count_host_links(pages: DataFrame) -> DataFrame:
    """Count the ``pages`` (host, html) linking each ``src`` host to a different ``dst`` host."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1))
    normalised_targets = F.array_distinct(F.transform(targets, _ascii_lower))
    links = pages.select(
        F.col("host").alias("src"), F.explode(normalised_targets).alias("dst")
    )
    src, dst = F.col("src"), F.col("dst")
    external_links = links.filter((src != "") & (dst != "") & (src != dst))
    return external_links.groupBy(src, dst).agg(F.count("*").alias("pages"))


@tidy
def propagate(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed (host, verdict).

    Every seed starts with a score of 1, so thresholds are independent of graph size. In each
    iteration a host propagates its residual (the mass it just received), scaled by ``damping`` and
    split in proportion to the links' page counts. Iteration stops once the remaining mass could add
    at most ``tolerance`` to the sum of all scores, regardless of the number of seeds. Each
    iteration is materialised.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    node_keys = ["verdict", "host"]
    residual = F.col("fresh")
    edges = _compute_edge_weights(links)
    seeds = seeds.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    seed_state = seeds.select(
        *node_keys, F.lit(1.0).alias("fresh"), F.lit(0).alias("degree")
    )
    state = materialise(
        seed_state.union(edges.select(*node_keys, F.lit(0.0), "degree"))
        .groupBy(*node_keys)
        .agg(F.max(residual).alias("fresh"), F.max("degree").alias("degree"))
        .withColumn("score", residual)
    )
    while _pending_mass(state) * damping / (1 - damping) > tolerance:
        senders = state.filter(residual > 0).drop("score")
        messages = skew_aware_lookup_join(
            edges.drop("degree"),
            senders,
            node_keys,
            weight="degree",
            spread_by="receiver",
        )
        contribution = damping * residual * F.col("share")
        updates = messages.filter(residual > 0).select(
            "verdict", "receiver", contribution, F.lit(0), contribution
        )
        state = materialise(
            state.select(*node_keys, F.lit(0.0).alias("fresh"), "degree", "score")
            .union(updates)
            .groupBy(*node_keys)
            .agg(*(F.sum(name).alias(name) for name in ("fresh", "degree", "score")))
        )
    return state.groupBy("host").agg(
        F.sum(F.when(F.col("verdict") == ALLOW, F.col("score")).otherwise(0.0)).alias(
            "trust"
        ),
        F.sum(F.when(F.col("verdict") == BLOCK, F.col("score")).otherwise(0.0)).alias(
            "distrust"
        ),
    )


def _compute_edge_weights(links: DataFrame) -> DataFrame:
    """Compute the ``share`` of a host's trust or distrust that propagates to each ``receiver``."""
    forward = F.lit(ALLOW), "src", "dst"
    backward = F.lit(BLOCK), "dst", "src"
    both_directions = F.stack(F.lit(2), *forward, *backward).alias(
        "verdict", "host", "receiver"
    )
    edges = materialise(links.select(both_directions, "pages"))
    node_keys = ["verdict", "host"]
    totals = edges.groupBy(*node_keys).agg(
        F.sum("pages").alias("total"), F.count("*").alias("degree")
    )
    edges = skew_aware_lookup_join(
        edges, materialise(totals), node_keys, weight="degree", spread_by="receiver"
    )
    edge_weight = F.col("pages") / F.col("total")
    return materialise(
        edges.select(*node_keys, "receiver", "degree", edge_weight.alias("share"))
    )


def _pending_mass(state: DataFrame) -> float:
    """Return the total residual mass at nodes with at least one outgoing edge."""
    return state.filter(F.col("degree") > 0).agg(F.sum("fresh")).first()[0] or 0.0
