"""Account ownership hierarchy operators, supporting arbitrary depth and cycles.

Both algorithms use pointer jumping: after iteration *k*, a node points to its ancestor 2^k links up. They
take about log2(depth) iterations over a shrinking set of nodes and never build the transitive closure, which
is quadratic on a long chain. Every iteration is materialized to truncate the lineage. Pointers converge on
a few ancestors, so every join on a pointer is salted to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.functions.money import TOTAL_TYPE, money_sum, amount_or_zero
from dealwake.operators.joins import deduplicate_by_name, salted_lookup, union_by_name
from dealwake.operators.star import filter_closed_deals
from dealwake.workspace import materialize


def build_ownership_links(accounts: DataFrame) -> DataFrame:
    """Return one node per account name. ``parent`` equals ``subsidiary_of`` if that account exists, else null."""
    nodes = deduplicate_by_name(accounts, "account", "subsidiary_of")
    parents = deduplicate_by_name(accounts, "account").selectExpr(
        "account AS subsidiary_of", "account AS parent"
    )
    return salted_lookup(nodes, parents, "subsidiary_of", "account", "left")


def resolve_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Return each account's ``ultimate_parent``, its ``depth`` below that root, and a ``status``.

    The status is ``ok``, ``dangling`` if the root references a parent that does not exist, or ``cycle``
    if the parent chain enters a cycle. For ``cycle``, the other two columns are null.
    """
    is_root = F.col("parent").isNull()
    pointers = materialize(
        build_ownership_links(accounts).select(
            "account",
            F.coalesce("parent", "account").alias("ultimate_parent"),
            F.when(is_root, 0).otherwise(1).alias("depth"),
            F.when(
                is_root,
                F.when(F.col("subsidiary_of").isNull(), "ok").otherwise("dangling"),
            ).alias("status"),
        )
    )
    is_resolved = F.col("status").isNotNull()
    resolved_dfs, previous_count = [], None
    while True:
        resolved_dfs.append(pointers.where(is_resolved))
        unresolved = pointers.where(~is_resolved)
        unresolved_count = unresolved.count()
        # Each iteration resolves at least one node of any unfinished acyclic chain, so a stall means only cycles remain.
        if unresolved_count in (0, previous_count):
            return union_by_name(
                [
                    *resolved_dfs,
                    unresolved.select("account", F.lit("cycle").alias("status")),
                ]
            )
        previous_count = unresolved_count

        ancestors = union_by_name([*resolved_dfs, unresolved]).toDF(
            "ultimate_parent", "beyond", "further", "status"
        )
        joined = salted_lookup(
            unresolved.drop("status"), ancestors, "ultimate_parent", "account"
        )
        pointers = materialize(
            joined.select(
                "account",
                F.col("beyond").alias("ultimate_parent"),
                F.try_add("depth", "further").alias("depth"),
                "status",
            )
        )


def roll_up_revenue(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return each account's own closed revenue and its total including all subsidiaries, each counted once."""
    own_revenue = (
        filter_closed_deals(deals)
        .groupBy("account")
        .agg(money_sum("close_value").alias("own"))
    )
    nodes = build_ownership_links(accounts).join(own_revenue, "account", "left")
    totals = compute_subtree_totals(
        nodes.select(
            F.col("account").alias("node"), "parent", amount_or_zero("own").alias("own")
        )
    )
    return totals.select(
        F.col("node").alias("account"),
        (F.col("members") - 1).alias("subsidiary_count"),
        F.col("own").alias("own_revenue"),
        F.col("amount").cast(TOTAL_TYPE).alias("tree_revenue"),
    )


def compute_subtree_totals(nodes: DataFrame) -> DataFrame:
    """For each ``node``, count the ``members`` that reach it by ``parent`` links, and sum their ``own`` values.

    A node is a member of its own subtree. In each iteration every node propagates its running totals to the
    ancestor it points to, so after iteration *k* a node's totals cover all descendants fewer than 2^k links
    away. A node whose pointer passes the root becomes inactive; totals sent to it later are added at the end.
    """
    initial_state = nodes.selectExpr(
        "node",
        "own",
        "parent AS ancestor",
        "node AS least",
        "1L AS members",
        "own AS amount",
    )
    state = materialize(initial_state)
    has_ancestor = F.isnotnull("ancestor")
    inactive_dfs = [state.where(~has_ancestor)]
    previous_progress = None
    while True:
        state = materialize(_propagate_to_ancestors(state.where(has_ancestor)))
        inactive_dfs.append(state.where(~has_ancestor))
        active_nodes = state.where(has_ancestor)
        # These three counts decrease, in turn, until every acyclic chain is finished, only nodes on cycles
        # still receive totals, and each cycle has converged on its minimum node.
        count_exprs = (
            "count(*)",
            "count_if(handed)",
            "count(DISTINCT if(handed, least, NULL))",
        )
        progress = active_nodes.selectExpr(*count_exprs).first()
        if progress[0] == 0 or progress == previous_progress:
            break
        previous_progress = progress

    totals = union_by_name(
        [
            *inactive_dfs,
            active_nodes.where("NOT handed"),
            _compute_cycle_totals(active_nodes),
        ]
    )
    return totals.groupBy("node").agg(
        F.max("own").alias("own"),
        F.sum("members").alias("members"),
        F.sum("amount").alias("amount"),
    )


def _compute_cycle_totals(active_nodes: DataFrame) -> DataFrame:
    """Recompute each cycle node's totals from all nodes that reach its cycle, since propagation overcounts them."""
    cycle_totals = active_nodes.groupBy("cycle").agg(
        F.count("*").alias("members"), F.sum("own").alias("amount")
    )
    return salted_lookup(
        active_nodes.where("handed").select("node", "own", "cycle"),
        cycle_totals,
        "cycle",
        "node",
    )


def _propagate_to_ancestors(state: DataFrame) -> DataFrame:
    """Run one iteration of :func:`compute_subtree_totals`. Besides the totals, track for each node:

    * ``ancestor``: its pointer target, twice as far up as before; null once that is past the root.
    * ``handed``: whether any node pointed to it. At convergence this is true only on cycles.
    * ``least``: the minimum node that its pointer has traversed.
    * ``cycle``: its ancestor's ``least``, which at convergence identifies the cycle that it leads to.
    """
    ancestors = state.select("node", "ancestor", "least").toDF(
        "ancestor", "beyond", "cycle"
    )
    pointer_expr = (
        "struct(beyond AS ancestor, least(least, cycle) AS least, cycle) AS pointer"
    )
    joined = salted_lookup(state.drop("cycle"), ancestors, "ancestor", "node", "left")
    current_totals = joined.selectExpr("node", "own", pointer_expr, "members", "amount")
    propagated_totals = state.selectExpr("ancestor AS node", "members", "amount")
    agg_exprs = (
        "max(own) AS own",
        "max(pointer) AS pointer",
        "bool_or(pointer IS NULL) AS handed",
        "try_sum(members) AS members",
        "try_sum(amount) AS amount",
    )
    aggregated = (
        union_by_name([current_totals, propagated_totals])
        .groupBy("node")
        .agg(*map(F.expr, agg_exprs))
    )
    return aggregated.select("node", "own", "pointer.*", "handed", "members", "amount")
