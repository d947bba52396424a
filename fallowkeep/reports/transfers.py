"""Transfer graph reports for analyzing accounts that are protected only by their transfers."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.operators.candidates import select_candidates
from fallowkeep.operators.graph import (
    connected_components,
    nearest_source,
    undirected_edges,
)
from fallowkeep.operators.keys import join_parent, referenced_keys
from fallowkeep.policy import Policy
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.tables import Tables


def dormant_transfer_circles(
    tables: Tables, policy: Policy, as_of: datetime
) -> DataFrame:
    """Return each account in the transfer graph with its connected component (``circle_id``).

    An account is ``idle`` if, ignoring transfers, its latest logon makes it a purge candidate. If
    the entire component is idle (``circle_idle``), its members protect only each other.
    """
    other_guards = tuple(guard for guard in policy.guards if guard.table != "transfers")
    policy_without_transfers = replace(
        policy, guards=other_guards, activity="latest", nulls="ignore"
    )
    idle_df = select_candidates(tables, policy_without_transfers, as_of)
    components_df = connected_components(
        _build_transfer_edges(tables)
    ).withColumnRenamed("node", "account_id")
    members_df = Materialized(
        _get_transfer_account_ids(tables)
        .join(components_df, "account_id", "left")
        .join(idle_df, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("component", "account_id").alias("component"),
            F.col("tier").isNotNull().alias("idle"),
        )
    ).rows
    component_stats_df = members_df.groupBy("component").agg(
        F.min("account_id").alias("circle_id"),
        F.count("*").alias("circle_size"),
        F.every("idle").alias("circle_idle"),
    )
    return join_parent(members_df, component_stats_df, "component", "component").select(
        "account_id", "circle_id", "circle_size", "idle", "circle_idle"
    )


def payer_distance(tables: Tables) -> DataFrame:
    """Return the ``hops`` from each account in the transfer graph to the nearest paying account.

    Ties are broken by the lowest ``payer_id``.
    """
    payers_df = tables["payments"].select("account_id").dropna()
    distances_df = nearest_source(_build_transfer_edges(tables), payers_df).select(
        F.col("node").alias("account_id"), "hops", F.col("source").alias("payer_id")
    )
    return _get_transfer_account_ids(tables).join(distances_df, "account_id", "left")


def _build_transfer_edges(tables: Tables) -> DataFrame:
    return undirected_edges(tables["transfers"], "from_id", "to_id")


def _get_transfer_account_ids(tables: Tables) -> DataFrame:
    return referenced_keys(
        (tables["transfers"], column) for column in ("from_id", "to_id")
    ).dropna()
