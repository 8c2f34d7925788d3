"""Test the graph operators against in-memory reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from ledgerwatch.definitions import load_definitions
from ledgerwatch.model import TEXT, build_schema
from ledgerwatch.networks import risk
from ledgerwatch.networks.risk import card_terminal_risk_spread
from ledgerwatch.operators import distances
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.distances import IN_TASK_FACTOR, find_nearest_sources
from ledgerwatch.operators.skew import MIN_HOT_SETTING
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.scratch import materialize
from tests.support import (
    assert_rows,
    to_rows,
    run_sql,
    sample_dir,
    make_payment,
    write_tables,
)

EDGES_SCHEMA = build_schema(node=TEXT, other=TEXT)


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{number:04d}" for number in range(length)))


def search(edges, sources) -> dict[str, tuple[str, int]]:
    directed_edges = [*edges, *((dst, src) for src, dst in edges)]
    visited, hops = {}, 0
    frontier = {source: source for source in sources}
    while frontier:
        visited |= {node: (source, hops) for node, source in frontier.items()}
        candidates = [
            (frontier[src], dst) for src, dst in directed_edges if src in frontier
        ]
        frontier = {
            node: source
            for source, node in sorted(candidates)[::-1]
            if node not in visited
        }
        hops += 1
    return visited


def test_finds_connected_components_spanning_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(3)
    edges = make_chain_edges("chain", 1500) + [
        ("hub", f"spoke{number}") for number in range(700)
    ]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)]
    members = defaultdict(list)
    for node, component in to_rows(
        connected_components(create_local_df(session, edges, EDGES_SCHEMA))
    ):
        members[component].append(node)
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, nodes in members.items():
        assert sorted(nodes) == sorted(search(edges, [component]))


def test_distances_are_exact_in_small_and_large_components(spark):
    session = spark.newSession()
    session.conf.set(MIN_HOT_SETTING, str(100 // IN_TASK_FACTOR))
    edges = [("hub", f"spoke{number}") for number in range(80)]
    for branch in "abc":
        edges += [("hub", f"{branch}0000"), *make_chain_edges(branch, 30)]
    edges += make_chain_edges("small", 9) + make_chain_edges("unreached", 5)
    sources = ["spoke7", "spoke3", "a0029", "small0000", "small0008", "alone"]
    result_df = find_nearest_sources(
        create_local_df(session, edges, EDGES_SCHEMA),
        create_local_df(session, zip(sources), build_schema(node=TEXT)),
    )
    assert_rows(
        result_df,
        [(node, *nearest) for node, nearest in search(edges, sources).items()],
    )


def test_long_chain_converges_in_far_fewer_iterations_than_hops(spark, monkeypatch):
    session, iteration_flags = spark.newSession(), []
    session.conf.set(MIN_HOT_SETTING, str(2000 // IN_TASK_FACTOR))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")

    def materialize_spy(df):
        iteration_flags.append("is_new" in df.columns)
        return materialize(df)

    monkeypatch.setattr(distances, "materialize", materialize_spy)
    edges_df = create_local_df(session, make_chain_edges("n", 2400), EDGES_SCHEMA)
    result_df = find_nearest_sources(
        edges_df, create_local_df(session, [("n1200",)], build_schema(node=TEXT))
    )
    assert_rows(result_df, [(f"n{n:04d}", "n1200", abs(n - 1200)) for n in range(2400)])
    assert 2 < sum(iteration_flags) < 20


def reference_walk_scores(data_dir: str, steps: int) -> dict[tuple[str, str], float]:
    edges_sql = "SELECT card_num, terminal FROM fact_transactions"
    weights, degree = Counter(), Counter()
    for card, terminal in to_rows(run_sql(edges_sql, data_dir)):
        if card is not None and terminal is not None:
            edge = ("card", card), ("terminal", terminal)
            weights.update([edge, edge[::-1]])
            degree.update(edge)
    probing_alerts = to_rows(
        run_sql(load_definitions()["rule_selection_amount"], data_dir)
    )
    seeds = {("card", alert[1]) for alert in probing_alerts} & set(degree)
    scores = seed_scores = {
        node: 1 / len(seeds) if node in seeds else 0.0 for node in degree
    }
    for _ in range(steps):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / degree[src]
        scores = {
            node: 0.15 * seed_scores[node] + 0.85 * contributions[node]
            for node in degree
        }
    return scores


def test_risk_scores_match_reference_random_walk(
    spark, strained, awkward_dir, empty_dir
):
    cases = (
        (spark, sample_dir("sf0.001"), 20),
        (strained, awkward_dir, 4),
        (spark, empty_dir, 2),
    )
    for session, data_dir, steps in cases:
        rows = to_rows(card_terminal_risk_spread(session, data_dir, steps))
        expected = reference_walk_scores(data_dir, steps)
        assert len(rows) == len(expected)
        assert {row[:2]: row[2] for row in rows} == pytest.approx(expected, rel=1e-10)


def test_risk_propagates_per_block_instead_of_per_node(spark, tmp_path, monkeypatch):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set(MIN_HOT_SETTING, "50")
    pairs = [
        (f"K{n}", terminal) for n in range(200) for terminal in ("online", f"T{n}")
    ]
    pairs += [("pooled", f"T{n}") for n in range(150)] + [("pooled", "online")] * 3
    payments = [
        make_payment("1", "09:00", card, terminal=terminal) for card, terminal in pairs
    ]
    attempts = enumerate(["REJECT", "REJECT", "SUCCESS"])
    payments += [
        make_payment("2", f"10:0{n}", "K0", 9 - n, result) for n, result in attempts
    ]
    data_dir = write_tables(tmp_path, fact_transactions=payments)

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(risk, "materialize", materialize_spy)
    rows = to_rows(card_terminal_risk_spread(session, data_dir, 8))
    assert len(rows) == 403
    assert {row[:2]: row[2] for row in rows} == pytest.approx(
        reference_walk_scores(data_dir, 8), rel=1e-10
    )
    assert materialized_dfs[-2].count() == 3 * 3
