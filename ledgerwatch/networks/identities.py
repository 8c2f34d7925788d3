"""Link clients who share a passport or phone and may be the same person or a fraud ring.

The graph is bipartite: clients link to their passports and phones, never directly to each other.
A phone shared by n clients therefore needs n edges rather than O(n^2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.distances import find_nearest_sources
from ledgerwatch.operators.joins import flag_matched, lookup, materialize_for_join
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

# A node ID is a one-letter type prefix followed by the value.
CLIENT, PASSPORT, PHONE = "c", "p", "t"


def _encode_node(prefix: str, column: str) -> Column:
    return F.concat(F.lit(prefix), column)


def _decode_node_value(node_col: str) -> Column:
    return F.substr(node_col, F.lit(2))


def _shared_identifier_edges(client_history: DataFrame) -> DataFrame:
    """Return client-to-identifier edges for passports and phones shared by multiple clients."""
    identifiers = F.explode(
        F.array(_encode_node(PASSPORT, "passport_num"), _encode_node(PHONE, "phone"))
    )
    client_identifiers = client_history.select(
        _encode_node(CLIENT, "client_id").alias("node"), identifiers.alias("other")
    )
    edges = client_identifiers.filter(F.isnotnull("other")).distinct()
    shared = edges.groupBy("other").count().filter(F.col("count") > 1).drop("count")
    return materialize(
        lookup(
            edges,
            materialize_for_join(shared),
            "other",
            "semi",
            like=client_identifiers,
        )
    )


def _build_client_nodes(client_history: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return one ``node`` per client, flagged ``barred`` if any of its passports is blacklisted."""
    passports = client_history.select("client_id", "passport_num")
    return (
        flag_matched(passports, blacklist, "passport_num", "barred")
        .groupBy(_encode_node(CLIENT, "client_id").alias("node"))
        .agg(F.bool_or("barred").alias("barred"))
    )


def client_identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into rings connected by shared current or historical passports or phones.

    Each client's row has its ring's ID (the minimum client ID), size and blacklisted member count.
    A client with no shared identifiers forms a singleton ring.
    """
    warehouse = Warehouse(spark, data_dir)
    client_history = warehouse["client_hist"].filter(F.isnotnull("client_id"))
    components = connected_components(_shared_identifier_edges(client_history))
    members = materialize(
        _build_client_nodes(client_history, warehouse["fact_blacklist"])
        .join(components, "node", "left")
        .select(
            _decode_node_value("node").alias("client_id"),
            F.expr("nvl(component, node) AS ring"),
            "barred",
        )
    )
    rings = members.groupBy("ring").agg(
        F.min("client_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.count_if("barred").alias("barred_members"),
    )
    return lookup(members.drop("barred"), rings, "ring", "inner").drop("ring")


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's distance to the nearest blacklisted client, in shared-identifier hops.

    Ties are broken by the lowest client ID. Clients with no path to a blacklisted client are
    omitted.
    """
    warehouse = Warehouse(spark, data_dir)
    client_history = warehouse["client_hist"].filter(F.isnotnull("client_id"))
    edges, blacklisted_clients = run_in_parallel(
        spark,
        [
            lambda: _shared_identifier_edges(client_history),
            lambda: materialize(
                _build_client_nodes(client_history, warehouse["fact_blacklist"]).filter(
                    "barred"
                )
            ),
        ],
    )
    return (
        find_nearest_sources(edges, blacklisted_clients)
        .filter(F.col("node").startswith(CLIENT))
        .select(
            _decode_node_value("node").alias("client_id"),
            # Each client-to-client hop is two edges: client -> identifier -> client.
            (F.col("hops") / 2).cast("int").alias("hops"),
            _decode_node_value("source").alias("nearest_barred"),
        )
    )
