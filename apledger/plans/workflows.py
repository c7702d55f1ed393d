"""Jobs of approval-workflow attribution and its audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import merge as M
from apledger.operators import workflow as W
from apledger.plans.common import tables
from apledger.plans.sql_common import (
    DOCUMENT_WORKFLOW, ELIGIBLE_LINKS, LATEST_ITEM, LATEST_WORKFLOW, MERGED_HEADERS, NORMALISED_KEYS,
    SCOPE, SCOPED_HEADERS, to_num,
)

HEADER_KEY = ["source", "company", "doc_no", "fiscal_year", "parked"]
WORKFLOW_COLUMNS = ["workflow_id", "work_item_id", "work_item_type", "task_id", "work_item_status",
                    "work_item_date", "actual_agent"]

_KEYS = "WITH" + ",".join([SCOPE, SCOPED_HEADERS, MERGED_HEADERS, NORMALISED_KEYS])
_DOC_WF = "WITH" + ",".join(
    [SCOPE, SCOPED_HEADERS, MERGED_HEADERS, NORMALISED_KEYS, ELIGIBLE_LINKS, LATEST_WORKFLOW,
     LATEST_ITEM, DOCUMENT_WORKFLOW]
)


def _normalised(spark: SparkSession, data_dir: str, as_of=None):
    t = tables(spark, data_dir)
    return t, M.normalised_reference_keys(M.merged_headers(t.doc_headers, t.scope_rules, as_of))


def normalised_reference_keys(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merged headers with their workflow object key (NULL reference keys dropped)."""
    _, keys = _normalised(spark, data_dir, as_of)
    return keys.select(*HEADER_KEY, "reference_key", "object_key")


NORMALISED_REFERENCE_KEYS_SQL = _KEYS + """
SELECT source, company, doc_no, fiscal_year, parked, reference_key, object_key FROM normalised
"""


def composite_key(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merged headers with the latest workflow linked under their own company, number and year.

    It also finds approvals of documents whose reference key is missing or damaged.
    """
    t = tables(spark, data_dir)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of).withColumn("object_key", E.composite_key())
    latest = W.latest_workflow_per_object(t.workflow_links).drop("link_rows")
    return heads.join(latest, W.OBJECT, "left").select(*HEADER_KEY, "object_key", "workflow_id")


COMPOSITE_KEY_SQL = "WITH" + ",".join([SCOPE, SCOPED_HEADERS, MERGED_HEADERS, ELIGIBLE_LINKS, LATEST_WORKFLOW]) + """
SELECT h.source, h.company, h.doc_no, h.fiscal_year, h.parked, h.company || h.doc_no || h.fiscal_year AS object_key, w.workflow_id
FROM merged_headers h
LEFT JOIN latest_workflow w ON w.source = h.source AND w.object_key = h.company || h.doc_no || h.fiscal_year
"""


def key_shape_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per source: header rows by reference-key shape, and rows kept by normalisation.

    One aggregate pass; ``recombined_rows`` counts the rows that survive the
    key normalisation, so a gap against the shape counts reveals lost rows.
    """
    t = tables(spark, data_dir)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of)
    key = F.col("reference_key")
    return heads.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(key.isNull()).alias("null_keys"),
        F.count_if(F.length(key) == 18).alias("keys_18"),
        F.count_if(key.isNotNull() & (F.length(key) != 18)).alias("other_keys"),
        F.count_if(E.normalise_reference_key(key).isNotNull()).alias("recombined_rows"),
    )


KEY_SHAPE_AUDIT_SQL = "WITH" + ",".join([SCOPE, SCOPED_HEADERS, MERGED_HEADERS, NORMALISED_KEYS]) + """
SELECT h.source, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE reference_key IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE length(reference_key) = 18)::BIGINT AS keys_18,
       count(*) FILTER (WHERE reference_key IS NOT NULL AND length(reference_key) <> 18)::BIGINT AS other_keys,
       (SELECT count(*) FROM normalised n WHERE n.source = h.source)::BIGINT AS recombined_rows
FROM merged_headers h GROUP BY h.source
"""


def eligible_workflow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links attaching an approval workflow to a business object."""
    return W.eligible_links(tables(spark, data_dir).workflow_links)


ELIGIBLE_WORKFLOW_LINKS_SQL = "WITH" + ELIGIBLE_LINKS + " SELECT * FROM eligible_links"


def latest_workflow_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object's newest approval workflow and its eligible link rows."""
    return W.latest_workflow_per_object(tables(spark, data_dir).workflow_links)


LATEST_WORKFLOW_PER_OBJECT_SQL = "WITH" + ",".join([ELIGIBLE_LINKS, LATEST_WORKFLOW]) + """
SELECT source, object_key, workflow_id, link_rows::BIGINT AS link_rows FROM latest_workflow
"""


def latest_workflow_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible link row tied for the newest workflow of its object."""
    return W.latest_workflow_ties(tables(spark, data_dir).workflow_links)


LATEST_WORKFLOW_TIES_SQL = "WITH" + ELIGIBLE_LINKS + f"""
SELECT object_key, link_type, link_task_id, workflow_id, source FROM (
  SELECT *, max({to_num('workflow_id')}) OVER (PARTITION BY source, object_key) AS top FROM eligible_links)
WHERE {to_num('workflow_id')} = top
"""


def latest_workflow_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows tied for the newest workflow, objects, and greatest ids per object.

    Three partial aggregates of the eligible links. ``tie_rows`` above the other two reveals ties.
    """
    links = tables(spark, data_dir).workflow_links
    tied = W.latest_workflow_ties(links).groupBy("source").agg(F.count(F.lit(1)).alias("tie_rows"))
    latest = W.latest_workflow_per_object(links).groupBy("source").agg(
        F.count(F.lit(1)).alias("ranked_rows"), F.count("workflow_id").alias("max_rows"))
    return tied.join(latest, "source")


LATEST_WORKFLOW_TIE_AUDIT_SQL = "WITH" + ELIGIBLE_LINKS + f""",
ranked AS (
  SELECT source,
         dense_rank() OVER (PARTITION BY source, object_key ORDER BY {to_num('workflow_id')} DESC) AS dr,
         row_number() OVER (PARTITION BY source, object_key ORDER BY {to_num('workflow_id')} DESC) AS rn
  FROM eligible_links)
SELECT r.source, count(*) FILTER (WHERE dr = 1)::BIGINT AS tie_rows,
       count(*) FILTER (WHERE rn = 1)::BIGINT AS ranked_rows,
       (SELECT count(*) FROM (SELECT DISTINCT source, object_key FROM eligible_links) e
        WHERE e.source = r.source)::BIGINT AS max_rows
FROM ranked r GROUP BY r.source
"""


def workflow_link_fanout_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per source: eligible links, keyed headers, and rows after joining the two."""
    t, keys = _normalised(spark, data_dir, as_of)
    links = W.eligible_links(t.workflow_links)
    per_object = links.groupBy("source", "object_key").agg(F.count(F.lit(1)).alias("_links"))
    joined = keys.join(per_object, ["source", "object_key"], "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.sum(F.coalesce(F.col("_links"), F.lit(1))).alias("joined_rows"),
    )
    link_counts = per_object.groupBy("source").agg(F.sum("_links").alias("eligible_links"))
    out = link_counts.join(joined, "source", "full")
    return out.select(
        "source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("eligible_links", "header_rows", "joined_rows")],
    )


WORKFLOW_LINK_FANOUT_AUDIT_SQL = _KEYS + "," + ELIGIBLE_LINKS + """,
sources AS (SELECT source FROM normalised UNION SELECT source FROM eligible_links),
joined AS (SELECT n.source FROM normalised n LEFT JOIN eligible_links e
           ON e.source = n.source AND e.object_key = n.object_key)
SELECT s.source,
  (SELECT count(*) FROM eligible_links x WHERE x.source = s.source)::BIGINT AS eligible_links,
  (SELECT count(*) FROM normalised x WHERE x.source = s.source)::BIGINT AS header_rows,
  (SELECT count(*) FROM joined x WHERE x.source = s.source)::BIGINT AS joined_rows
FROM sources s
"""


def latest_work_item_per_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workflow's newest workflow or dialog work item."""
    return W.latest_work_item_per_workflow(tables(spark, data_dir).work_items).select(
        "source", "workflow_id", "work_item_id", "work_item_type", "work_item_status", "task_id",
        "work_item_date", "actual_agent",
    )


LATEST_WORK_ITEM_PER_WORKFLOW_SQL = "WITH" + LATEST_ITEM + """
SELECT source, workflow_id, work_item_id, work_item_type, work_item_status, task_id, work_item_date, actual_agent
FROM latest_item
"""


def document_workflow_frame(spark: SparkSession, data_dir: str, as_of=None, columns: Sequence[str] = ()):
    """The tables, and each document's header key, workflow, work item and ``columns``, same-numbered documents with workflows collapsed."""
    t, keys = _normalised(spark, data_dir, as_of)
    attached = W.attach_object_workflow(keys, t.workflow_links, t.work_items)
    return t, W.collapse_documents(attached.select(*dict.fromkeys([*HEADER_KEY, "workflow_id", "work_item_id", *columns])))


def document_workflow(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each keyed document with its latest approval workflow and work item,
    same-numbered documents with workflows collapsed to one."""
    columns = ["object_key", *WORKFLOW_COLUMNS]
    _, docs = document_workflow_frame(spark, data_dir, as_of, columns)
    return docs.select(*HEADER_KEY, *columns)


DOCUMENT_WORKFLOW_SQL = _DOC_WF + " SELECT * FROM document_workflow"


def latest_item_agents(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per agent of each document's latest work item."""
    t, docs = document_workflow_frame(spark, data_dir, as_of)
    with_item = docs.where(F.col("work_item_id").isNotNull())
    return W.expand_agents(with_item, t.work_item_agents).select(*HEADER_KEY, "work_item_id", "agent_id")


LATEST_ITEM_AGENTS_SQL = _DOC_WF + """
SELECT d.source, d.company, d.doc_no, d.fiscal_year, d.parked, d.work_item_id, a.agent_id
FROM document_workflow d LEFT JOIN work_item_agents a
  ON a.source = d.source AND a.work_item_id = d.work_item_id
WHERE d.work_item_id IS NOT NULL
"""


def agent_pending_items(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per agent: documents whose latest approval step waits for that agent."""
    t, docs = document_workflow_frame(spark, data_dir, as_of, ["work_item_status"])
    pending = docs.where(F.col("work_item_status").isin(list(config.PENDING_STATUSES)))
    agents = W.expand_agents(pending, t.work_item_agents).where(F.col("agent_id").isNotNull())
    return agents.groupBy("agent_id").agg(
        F.count_distinct(F.struct("source", "company", "doc_no", "fiscal_year")).alias("pending_documents")
    )


AGENT_PENDING_ITEMS_SQL = _DOC_WF + """
SELECT a.agent_id, count(DISTINCT (d.source, d.company, d.doc_no, d.fiscal_year))::BIGINT AS pending_documents
FROM document_workflow d JOIN work_item_agents a ON a.source = d.source AND a.work_item_id = d.work_item_id
WHERE d.work_item_status IN ('READY', 'STARTED')
GROUP BY a.agent_id
"""


def documents_without_workflow(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Keyed documents with no eligible approval workflow link."""
    t, keys = _normalised(spark, data_dir, as_of)
    linked = W.eligible_links(t.workflow_links).select("source", "object_key").distinct()
    return keys.join(linked, ["source", "object_key"], "left_anti").select(*HEADER_KEY, "object_key")


DOCUMENTS_WITHOUT_WORKFLOW_SQL = _KEYS + "," + ELIGIBLE_LINKS + """
SELECT source, company, doc_no, fiscal_year, parked, object_key FROM normalised n
WHERE NOT EXISTS (SELECT 1 FROM eligible_links e WHERE e.source = n.source AND e.object_key = n.object_key)
"""


def multi_workflow_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose approval was restarted: two or more distinct eligible workflows."""
    links = W.eligible_links(tables(spark, data_dir).workflow_links)
    ordered = F.struct(E.numeric_id("workflow_id").alias("n"), F.col("workflow_id").alias("id"))
    return (
        links.groupBy("source", "object_key")
        .agg(
            F.count_distinct("workflow_id").alias("workflows"),
            F.min(ordered)["id"].alias("first_workflow_id"),
            F.max(ordered)["id"].alias("latest_workflow_id"),
        )
        .where(F.col("workflows") >= 2)
    )


MULTI_WORKFLOW_OBJECTS_SQL = "WITH" + ELIGIBLE_LINKS + f"""
SELECT source, object_key, count(DISTINCT workflow_id)::BIGINT AS workflows,
       arg_min(workflow_id, ({to_num('workflow_id')}, workflow_id)) AS first_workflow_id,
       arg_max(workflow_id, ({to_num('workflow_id')}, workflow_id)) AS latest_workflow_id
FROM eligible_links GROUP BY source, object_key HAVING count(DISTINCT workflow_id) >= 2
"""


def distinct_workflow_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct approval workflows per source."""
    links = W.eligible_links(tables(spark, data_dir).workflow_links)
    return links.groupBy("source").agg(F.count_distinct("workflow_id").alias("workflows"))


DISTINCT_WORKFLOW_COUNT_SQL = "WITH" + ELIGIBLE_LINKS + """
SELECT source, count(DISTINCT workflow_id)::BIGINT AS workflows FROM eligible_links GROUP BY source
"""


def approx_distinct_workflows(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct approval workflows per source (HyperLogLog++).

    Fixed-size sketches merge on the map side, so the estimate costs one
    small shuffle however many workflows there are; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    links = W.eligible_links(tables(spark, data_dir).workflow_links)
    return links.groupBy("source").agg(
        F.approx_count_distinct("workflow_id", rsd).cast("double").alias("workflows_estimate")
    )


def agent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned agents with their names from the directory; an id with two holders names both."""
    t = tables(spark, data_dir)
    return W.name_agents(t.work_item_agents, t.agent_directory).select("source", "work_item_id", "agent_id", "agent_name")


AGENT_NAMES_SQL = """
SELECT a.source, a.work_item_id, a.agent_id, n.agent_name
FROM work_item_agents a LEFT JOIN (
  SELECT agent_id, string_agg(name, ' / ' ORDER BY name) AS agent_name
  FROM (SELECT DISTINCT agent_id, concat_ws(' ', first_name, last_name) AS name FROM agent_directory) GROUP BY agent_id) n
  ON n.agent_id = a.agent_id
"""
