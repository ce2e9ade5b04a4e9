"""Traverse the reporting hierarchy. A person may have several supervisors, and the graph may contain cycles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.graph import find_shortest_paths
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.reach import sum_reachable_weights
from clerkwork.plans.hr.warehouse import PERSON_KEY, person_key
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import stage


def get_distinct_people(employees: DataFrame) -> DataFrame:
    """Return distinct people as structs of company and employee number."""
    return employees.select(_person_struct("prer", "pren").alias("person")).distinct()


def build_reporting_edges(
    employees: DataFrame, supervisor_links: DataFrame
) -> DataFrame:
    """Build distinct ``person`` to ``supervisor`` edges between known employees, excluding self-loops."""
    people = get_distinct_people(employees)
    edges = supervisor_links.select(
        _person_struct("sper", "spen").alias("person"),
        _person_struct("spsper", "spspen").alias("supervisor"),
    )
    matched_edges = lookup_join(
        edges.filter("person != supervisor"),
        people.toDF("supervisor"),
        ["supervisor"],
        "semi",
    )
    return lookup_join(matched_edges, people, ["person"], "semi", like=edges).distinct()


def compute_chain_of_command(
    employees: DataFrame, supervisor_links: DataFrame
) -> DataFrame:
    """Return each person's nearest root (someone without a supervisor) and their depth below it.

    Ties are broken by the smallest root key. Depth and root are null if every path ends in a cycle.

    Only supervisors are traversed; each person then takes the shortest path through one of their supervisors.
    """
    edges = stage(build_reporting_edges(employees, supervisor_links))
    candidate_paths = lookup_join(edges, _find_supervisor_paths(edges), ["supervisor"])
    return (
        candidate_paths.selectExpr("person", "way", "true as reports")
        .unionByName(get_distinct_people(employees), allowMissingColumns=True)
        .groupBy("person")
        .agg(
            F.expr(
                "if(count(reports) = 0, struct(0 as depth, person as head), min(way)) as way"
            )
        )
        .select("person.*", "way.depth", "way.head.*")
        .toDF(*PERSON_KEY, "depth", "head_company", "head_employee_no")
    )


def compute_span_of_control(
    employees: DataFrame, supervisor_links: DataFrame
) -> DataFrame:
    """Count each supervisor's direct reports and distinct reports at any depth.

    Most people are leaf nodes with a single supervisor. They are pre-aggregated into a weight on
    that supervisor, so only the remaining nodes need to be traversed.
    """
    edges = stage(build_reporting_edges(employees, supervisor_links))
    degrees = stage(
        _compute_degrees(edges).filter("direct_reports > 0 or supervisors > 1")
    )
    traversal_nodes = degrees.select("person")
    leaf_counts = (
        lookup_join(edges, traversal_nodes, ["person"], "anti")
        .groupBy(F.col("supervisor").alias("person"))
        .count()
    )
    weighted_nodes = stage(
        degrees.join(leaf_counts, "person", "left").fillna(0, ["count"])
    )
    reversed_edges = lookup_join(edges, traversal_nodes, ["person"], "semi").selectExpr(
        "supervisor as source", "person as target"
    )
    descendant_counts = sum_reachable_weights(
        weighted_nodes.selectExpr("person as node", "1 + count as below"),
        stage(reversed_edges),
    )
    totals = weighted_nodes.filter("direct_reports > 0").join(
        descendant_counts.withColumnRenamed("node", "person"), "person"
    )
    return totals.selectExpr(
        "person.*", "direct_reports", "count + below as total_reports"
    )


@job
def org_chain_of_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's depth in the hierarchy, or null if all their reporting lines end in cycles."""
    return compute_chain_of_command(
        *read_tables(spark, data_dir, "hr_employees", "hr_supervisors")
    )


@job
def org_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supervisor's direct reports and total reports at any depth."""
    return compute_span_of_control(
        *read_tables(spark, data_dir, "hr_employees", "hr_supervisors")
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Count the ``supervisors`` and ``direct_reports`` of each person in ``edges``."""
    endpoints = edges.selectExpr(
        "stack(2, person, true, supervisor, false) as (person, upward)"
    )
    return endpoints.groupBy("person").agg(
        F.expr("count_if(upward) as supervisors"),
        F.expr("count_if(not upward) as direct_reports"),
    )


def _find_supervisor_paths(edges: DataFrame) -> DataFrame:
    """For each ``supervisor`` that reaches a root, return a direct report's depth and root through them as ``way``."""
    roots = (
        _compute_degrees(edges).filter("supervisors = 0").selectExpr("person as node")
    )
    supervisor_edges = lookup_join(
        edges, edges.selectExpr("supervisor as person").distinct(), ["person"], "semi"
    )
    reversed_edges = stage(
        supervisor_edges.selectExpr(
            "supervisor as source", "person as target", "1 as length"
        )
    )
    shortest_paths = find_shortest_paths(roots, reversed_edges)
    return shortest_paths.selectExpr(
        "node as supervisor", "struct(depth + 1 as depth, origin as head) as way"
    )


def _person_struct(company_col: str, employee_no_col: str) -> Column:
    return F.struct(*person_key(company_col, employee_no_col))
