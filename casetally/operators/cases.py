"""Case-level analysis: registry entries, parent-child hierarchies and linked cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, when

from casetally.functions.dates import parse_day_first_midnight
from casetally.operators import graphs
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import union_by_name
from casetally.rules import DEFAULT_RULES, Rules
from casetally.sources.scratch import materialize

# Entry date (dd/MM/yyyy) of the registry rows that the daily job outputs.
REGISTRY_ENTRY_DATE = "15/10/2019"


def filter_registry_entries(
    registry: DataFrame, entry_date: str = REGISTRY_ENTRY_DATE, column: str = "entry_ts"
) -> DataFrame:
    """Return the registry rows entered at exactly midnight on ``entry_date`` (``dd/MM/yyyy``).

    A string column is compared directly with the unparsed ``entry_date``.
    """
    midnight = lit(parse_day_first_midnight(entry_date).isoformat()).cast(
        "timestamp_ntz"
    )
    is_string = dict(registry.dtypes)[column] == "string"
    return registry.filter(col(column) == (entry_date if is_string else midnight))


def reconcile_registry(
    backlog: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether each open case is registered exactly once, under its backlog portfolio."""
    open_cases = rules.merge_portfolios(backlog.dropna(subset="case_id")).groupBy(
        "case_id"
    )
    open_cases = open_cases.agg(
        count("*").alias("backlog_rows"),
        F.min("portfolio").alias("lowest"),
        F.max("portfolio").alias("highest"),
    )
    registered_cases = rules.merge_portfolios(registry).groupBy("case_id")
    registered_cases = registered_cases.agg(
        count("*").alias("registry_rows"),
        F.max("registry_id").alias("registry_id"),
        max_by("portfolio", "registry_id").alias("registry_portfolio"),
    )
    portfolio_differs = expr(
        "lowest != registry_portfolio OR highest != registry_portfolio"
    )
    status = (
        when(col("registry_rows") == 0, "unregistered")
        .when(portfolio_differs, "portfolio_differs")
        .when(col("registry_rows") > 1, "registered_twice")
        .otherwise("ok")
    )
    joined = open_cases.join(registered_cases, "case_id", "left").fillna(
        {"registry_rows": 0}
    )
    return joined.withColumn("status", status).drop("lowest", "highest")


def find_root_cases(
    registry: DataFrame, backlog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each registered case's root, its depth and the open request count for its hierarchy.

    The parent comes from a case's latest registration. An unregistered parent is treated as a root.
    All three values are null for a case whose ancestor chain contains a cycle.
    """
    cases = registry.dropna(subset="case_id").withColumnRenamed("case_id", "node")
    parents = cases.groupBy("node").agg(
        max_by("parent_case_id", "registry_id").alias("parent")
    )
    parents = materialize(parents, "parents")
    roots = parents.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    nodes = roots.unionByName(graphs.find_roots(parents.dropna())).selectExpr(
        "node AS case_id", "root AS root_case_id", "int(depth) AS depth"
    )
    request_counts = (
        nodes.join(rules.case_requests(backlog).groupBy("case_id").count(), "case_id")
        .groupBy("root_case_id")
        .agg(F.sum("count").alias("family_requests"))
    )
    resolved = null_safe_join(
        nodes.dropna(subset="root_case_id"), request_counts, ["root_case_id"]
    )
    return union_by_name(
        resolved.fillna({"family_requests": 0}), nodes.filter("root_case_id IS NULL")
    )


def group_linked_cases(history: DataFrame) -> DataFrame:
    """Group cases into connected components based on shared filing numbers.

    ``group_id`` is the component's minimum case ID. Cases sharing a filing number are linked to
    their minimum case ID rather than pairwise, which keeps the edge count linear in the input size.
    """
    case_filings = (
        history.select("case_id", "filing_no").dropna(subset="case_id").distinct()
    )
    case_filings = materialize(case_filings, "case-filings")
    filings = case_filings.dropna()
    shared = (
        filings.groupBy("filing_no")
        .agg(F.min("case_id").alias("neighbour"), count("*").alias("cases"))
        .filter("cases > 1")
    )
    edges = null_safe_join(filings, shared, ["filing_no"], "inner").withColumnRenamed(
        "case_id", "node"
    )
    non_roots = graphs.connected_components(edges).toDF("case_id", "group_id")
    group_sizes = non_roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_cases")
    )
    linked_cases = null_safe_join(non_roots, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("case_id", col("group_id"))
    )
    cases = case_filings.select("case_id").distinct()
    return cases.join(linked_cases, "case_id", "left").selectExpr(
        "case_id",
        "coalesce(group_id, case_id) AS group_id",
        "coalesce(group_cases, 1) AS group_cases",
    )
