"""Approval workflow attribution: latest workflow per object, latest work item
per workflow, agents.

The workflow side is reduced before it meets the ledger: one row per object
(its newest approval workflow and that workflow's newest step) is built from
the links and work items alone, then joined once to the documents on the
object key. Documents never join the raw link or work-item tables, so neither
restarts nor decoy links can fan the ledger out, and no join runs on a NULL
workflow id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators.relational import bounded_broadcast, latest_per_key, null_safe_join_key
from apledger.sources.publish import checkpointed

OBJECT = ["source", "object_key"]
ITEM_COLUMNS = ["work_item_id", "work_item_type", "work_item_status", "task_id", "task_text",
                "work_item_text", "work_item_date", "work_item_creator", "work_item_user",
                "actual_agent", "forwarded_by"]


def eligible_links(links: DataFrame) -> DataFrame:
    """Links attaching an approval workflow: type 99, task 'WS...', a workflow id."""
    return links.where(E.is_approval_link())


def filter_work_items(work_items: DataFrame, types=config.APPROVAL_ITEM_TYPES) -> DataFrame:
    """Work items of the given types (NULL type fails)."""
    return work_items.where(F.col("work_item_type").isin(list(types)))


def latest_workflow_per_object(links: DataFrame) -> DataFrame:
    """(source, object_key) -> newest eligible workflow id and the object's link rows.

    A plain grouped aggregate (partial on the map side), comparing ids as
    numbers; among equal numbers the greater text wins, so the pick is total.
    """
    best = F.max(F.struct(E.numeric_id("workflow_id").alias("n"), F.col("workflow_id").alias("id")))
    return eligible_links(links).groupBy(*OBJECT).agg(
        best["id"].alias("workflow_id"), F.count(F.lit(1)).alias("link_rows")
    )


def latest_workflow_ties(links: DataFrame) -> DataFrame:
    """Every eligible link row whose id equals its object's greatest id.

    The greatest id per object is a partial aggregate joined back, so an
    object with very many link rows is combined map-side and its join can be
    split, where a window would hold it in one task.
    """
    eligible = eligible_links(links).withColumn("_n", E.numeric_id("workflow_id"))
    top = eligible.groupBy(*OBJECT).agg(F.max("_n").alias("_top"))
    tied = eligible.join(top, OBJECT, "inner").where(F.col("_n") == F.col("_top"))
    return tied.select(*links.columns)


def latest_work_item_per_workflow(work_items: DataFrame,
                                  types=config.APPROVAL_ITEM_TYPES) -> DataFrame:
    """(source, workflow_id) -> its newest work item of the approval types."""
    eligible = filter_work_items(work_items, types)
    order = [E.numeric_id("work_item_id").desc(), F.col("work_item_id").desc()]
    return latest_per_key(eligible, ["source", "workflow_id"], order)


def agent_lists(agents: DataFrame) -> DataFrame:
    """(source, work_item_id) -> the item's assigned agents, repeats kept.

    A work item has a handful of assignments, so the list stays small however
    large the table grows; partial aggregation builds it map-side.
    """
    return agents.groupBy("source", "work_item_id").agg(F.collect_list("agent_id").alias("agent_ids"))


def object_workflows(links: DataFrame, work_items: DataFrame, agents: DataFrame | None = None) -> DataFrame:
    """One row per linked object: latest workflow id plus its latest item's columns.

    Both sides are already one row per key, so this join cannot multiply rows;
    a workflow without an eligible item keeps NULL item columns. With
    ``agents`` the row also carries its item's agent list (``agent_ids``).
    """
    wf = latest_workflow_per_object(links).drop("link_rows")
    items = latest_work_item_per_workflow(work_items).select("source", "workflow_id", *ITEM_COLUMNS)
    if agents is not None:
        items = items.join(agent_lists(agents), ["source", "work_item_id"], "left")
    return wf.join(items, ["source", "workflow_id"], "left")


def attach_object_workflow(rows: DataFrame, links: DataFrame, work_items: DataFrame,
                           agents: DataFrame | None = None) -> DataFrame:
    """Left join rows carrying ``object_key`` to their object's workflow."""
    return rows.join(object_workflows(links, work_items, agents), OBJECT, "left")


def explode_agents(rows: DataFrame) -> DataFrame:
    """One row per entry of ``agent_ids``; rows without agents keep one row
    with NULL ``agent_id``. Same rows as :func:`expand_agents`, without a
    shuffle of the expanded rows."""
    return rows.select("*", F.explode_outer("agent_ids").alias("agent_id")).drop("agent_ids")


def latest_per_document(rows: DataFrame, tiebreak=()) -> DataFrame:
    """One row per (source, company, doc_no) of rows that have a workflow.

    Same-numbered documents of different fiscal years collapse, as the
    reporting rule requires: the greatest work item id wins (NULL
    last), then the greater fiscal year, then the posted form, then ``tiebreak``.
    """
    return latest_per_key(rows, ["source", "company", "doc_no"], [
        E.numeric_id("work_item_id").desc_nulls_last(),
        F.col("work_item_id").desc_nulls_last(),
        E.to_integer("fiscal_year").desc_nulls_last(),
        F.col("fiscal_year").desc_nulls_last(),
        F.col("parked").asc_nulls_last(),
        *tiebreak,
    ])


def collapse_documents(rows: DataFrame, tiebreak=()) -> DataFrame:
    """Rows without a workflow, and one row per document of the others.

    Only rows with a workflow are ranked, so a document with very many other lines fills no task.
    Both parts read ``rows`` as kept once, where each would otherwise join documents and workflows anew.
    """
    rows = checkpointed(rows)
    with_workflow = F.col("workflow_id").isNotNull()
    return rows.where(~with_workflow).unionByName(latest_per_document(rows.where(with_workflow), tiebreak))


def expand_agents(rows: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per assigned agent of the row's work item (left join).

    Rows without a work item, or with no agents, keep one row with NULL
    ``agent_id``. Repeated assignment rows repeat, so amounts repeat with
    them: sum ledger amounts per distinct line, not per agent row.
    """
    left = rows.withColumn(
        "_agent_key",
        null_safe_join_key(F.col("work_item_id"), ["source", "company", "doc_no", "fiscal_year"]),
    )
    right = agents.select(
        F.col("source").alias("_a_source"), F.col("work_item_id").alias("_a_item"), "agent_id"
    )
    cond = (left["source"] == right["_a_source"]) & (left["_agent_key"] == right["_a_item"])
    return left.join(right, cond, "left").drop("_agent_key", "_a_source", "_a_item")


def agent_directory_names(directory: DataFrame) -> DataFrame:
    """One row per alias with its holder's name; an alias with several holders names them all."""
    named = directory.select("agent_id", E.display_name("first_name", "last_name").alias("agent_name"))
    return named.groupBy("agent_id").agg(F.array_join(F.array_sort(F.collect_set("agent_name")), " / ").alias("agent_name"))


def name_agents(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join agent names on the alias, case-sensitive.

    The directory holds people, not transactions; it is broadcast when its
    checked size allows.
    """
    return rows.join(bounded_broadcast(agent_directory_names(directory)), "agent_id", "left")
