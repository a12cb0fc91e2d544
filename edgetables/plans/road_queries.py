"""Queries and jobs over the road graph (junctions and weighted one-way roads).

Each public function takes ``(spark, folder)`` and returns a DataFrame; see
:mod:`edgetables.plans.tables` for the folder layout.  Routes start at
junction 1 unless a source is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetables.operators.components import strong_components
from edgetables.operators.graph import PropertyGraph, aggregate_messages, complete_vertices, triplets
from edgetables.operators.profiles import one_row
from edgetables.operators.propagate import propagate, spread, spread_ids
from edgetables.operators.routes import (cost_lines, label_paths, path_lines, shortest_costs as costs_from,
                                         shortest_routes, subtree_totals, vertex_label)
from edgetables.plans import tables
from edgetables.plans.rounds import new_work_folder, stored
from edgetables.sources.versioned_table import write_once

# The usual route source.
SOURCE = 1


def road_graph_check(spark: SparkSession, folder: str) -> DataFrame:
    """One-row integrity profile of the road graph."""
    g = tables.road_graph(spark, folder)
    r = g.edges
    rows = r.agg(F.count(F.lit(1)).alias("roads"),
                 F.count_if(F.col("src") == F.col("dst")).alias("self_loops"),
                 F.count_if(F.col("weight") == 0).alias("zero_weight"))
    distinct_roads = r.select("src", "dst", "weight").distinct().agg(F.count(F.lit(1)).alias("distinct_roads"))
    parallel = (r.groupBy("src", "dst").count().agg(F.count_if(F.col("count") >= 2).alias("parallel_pairs")))
    ends = r.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    undeclared = ends.join(g.vertices.select("id"), "id", "left_anti").agg(
        F.count(F.lit(1)).alias("undeclared_endpoints"))
    nulls = g.vertices.agg(F.count_if(F.col("value").isNull()).alias("null_values"),
                           F.count_if(F.col("label").isNull()).alias("null_labels"))
    return one_row([rows, distinct_roads, parallel, undeclared, nulls], [
        "roads", "distinct_roads", "parallel_pairs", "self_loops", "zero_weight", "undeclared_endpoints",
        "null_values", "null_labels"])


def road_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every road between declared junctions with both junctions' label and value."""
    return triplets(tables.road_graph(spark, folder)).select(
        "src", "dst", "weight", "src_label", "src_value", "dst_label", "dst_value")


def complete_road_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Junctions plus a NULL-valued row for every road endpoint they lack."""
    return complete_vertices(tables.road_graph(spark, folder)).vertices.select("id", "label", "value", "declared")


def inbound_max_neighbour_value(spark: SparkSession, folder: str) -> DataFrame:
    """One message round: the largest larger value each junction receives from in-neighbours."""
    g = tables.road_graph(spark, folder)
    return aggregate_messages(
        g, F.col("src_value"), F.max,
        where=F.col("src_value").isNotNull() & F.col("dst_value").isNotNull()
        & (F.col("src_value") > F.col("dst_value")),
        count_as="n_msgs").select("id", "msg", F.col("n_msgs").cast("bigint"))


def graph_max_value(spark: SparkSession, folder: str) -> DataFrame:
    """The largest junction value in the graph."""
    return tables.table(spark, folder, "junctions").agg(F.max("value").alias("max_value"))


def propagate_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each junction's largest value over itself and every junction reaching it."""
    g = tables.road_graph(spark, folder)
    spreadv = spread(g, "value", "max")
    return (g.vertices.select("id").join(spreadv, "id", "left")
            .select("id", F.col("spread").alias("max_value")))


def least_upstream_id(spark: SparkSession, folder: str) -> DataFrame:
    """For each junction, the least id among itself and every vertex reaching it."""
    g = tables.road_graph(spark, folder)
    least = spread_ids(g, "min")
    return g.vertices.select("id").join(least, "id", "left").select("id", F.col("spread").alias("min_upstream"))


def max_value_spread_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole max-value job: spread the largest value along roads and write every junction's result.

    Writes ``out/values`` (id, value, max_value) and ``out/graph_max`` (one
    row, the graph-wide maximum) and returns the per-junction table.
    """
    out = out or new_work_folder(spark, "max-value")
    g = tables.road_graph(spark, folder)
    values = write_once(spark, out, "values", lambda: g.vertices.select("id", "value").join(
        spread(g, "value", "max", folder=f"{out}/rounds"), "id", "left").select("id", "value", F.col("spread").alias("max_value")))
    write_once(spark, out, "graph_max", lambda: values.agg(F.max("max_value").alias("max_value")))
    return values


def shortest_costs(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Least total road weight from the source junction to every junction."""
    return costs_from(tables.road_graph(spark, folder), source)


def _routes(spark: SparkSession, folder: str, source: int = SOURCE, all_vertices: bool = False) -> DataFrame:
    return shortest_routes(tables.road_graph(spark, folder), source, all_vertices=all_vertices)


def shortest_paths(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Cost, hops, predecessor and full route from the source to every junction."""
    return _routes(spark, folder, source)


def route_path_labels(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Chosen routes with each junction id replaced by its label."""
    labels = tables.table(spark, folder, "junctions").select("id", "label")
    return label_paths(_routes(spark, folder, source).select("id", "path"), labels).select("id", "labels")


def route_cost_report(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Report sentence per junction with its least cost from the source."""
    labels = tables.table(spark, folder, "junctions").select("id", "label")
    return cost_lines(shortest_costs(spark, folder, source), labels, vertex_label(labels, source))


def route_path_report(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Report sentence per junction with its labelled route and cost."""
    labels = tables.table(spark, folder, "junctions").select("id", "label")
    labelled = label_paths(_routes(spark, folder, source).select("id", "cost", "path"), labels)
    return path_lines(labelled, labels, vertex_label(labels, source))


def route_to_target(spark: SparkSession, folder: str, source: int = SOURCE, target: int | None = None) -> DataFrame:
    """The chosen route between one pair of junctions.

    Without a ``target`` the largest junction id is used.  An unknown source
    or target is an error.
    """
    junctions = tables.table(spark, folder, "junctions")
    if target is None:
        target = junctions.agg(F.max("id")).first()[0]
    if junctions.where(F.col("id") == F.lit(target)).limit(1).count() == 0:
        raise ValueError(f"target junction {target!r} is not declared")
    routes = _routes(spark, folder, source)
    return routes.where(F.col("id") == F.lit(target)).select(
        F.lit(source).cast("bigint").alias("source"), F.col("id").alias("target"), "cost", "hops", "path")


def unreachable_junctions(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """Declared junctions that no road route from the source reaches."""
    g = tables.road_graph(spark, folder)
    hop = PropertyGraph(g.vertices.select("id"), g.edges.select("src", "dst", F.lit(0).alias("weight")))
    reach = costs_from(hop, source)
    return (reach.where(F.col("cost").isNull()).select("id")
            .join(g.vertices.select("id", "label"), "id"))


def route_summary(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """One-row profile of all chosen routes from the source."""
    g = tables.road_graph(spark, folder)
    routes = shortest_routes(g, source, all_vertices=True, with_paths=False)
    declared = g.vertices.select("id").withColumn("_declared", F.lit(True))
    rt = routes.join(declared, "id", "left")
    stats = rt.where(F.col("_declared") & F.col("cost").isNotNull()).agg(
        F.count(F.lit(1)).alias("reachable"), F.sum("cost").alias("total_cost"),
        F.max("cost").alias("max_cost"), F.max("hops").alias("max_hops"))
    cost_u = rt.select(F.col("id").alias("src"), F.col("cost").alias("_cu")).where(F.col("_cu").isNotNull())
    cost_v = rt.where(F.col("_declared") & F.col("cost").isNotNull()).select(
        F.col("id").alias("dst"), F.col("cost").alias("_cv"))
    tight = (g.edges.join(cost_u, "src").join(cost_v, "dst")
             .where(F.col("_cu") + F.col("weight").cast("bigint") == F.col("_cv"))
             .groupBy("dst").agg(F.count_distinct("src").alias("_preds")))
    tied = tight.agg(F.count_if(F.col("_preds") >= 2).alias("tied"))
    row = one_row([stats, tied], ["reachable", "total_cost", "max_cost", "max_hops", "tied"])
    return row.withColumn("max_hops", F.col("max_hops").cast("int"))


def route_tree_depths(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """How many junctions the chosen routes reach after each number of roads."""
    routes = shortest_routes(tables.road_graph(spark, folder), source, with_paths=False)
    return routes.where("hops is not null").groupBy("hops").agg(F.count("*").alias("junctions"))


def route_traffic(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """How many junctions' chosen routes pass through each junction, its own included.

    The chosen routes form a tree, so these are the declared junctions in each
    one's subtree; no route is written out.
    """
    g = tables.road_graph(spark, folder)
    declared = g.vertices.select("id", F.lit(1).alias("value")).distinct()
    routes = shortest_routes(g, source, all_vertices=True, with_paths=False).where("cost is not null")
    passed = subtree_totals(routes.join(declared, "id", "left").select("id", "parent", F.coalesce("value", F.lit(0)).alias("value")))
    return declared.join(passed, "id", "left").select("id", F.coalesce("total", F.lit(0)).alias("routes"))


def heaviest_roads(spark: SparkSession, folder: str, source: int = SOURCE) -> DataFrame:
    """The heaviest single road that one must accept to reach each junction from the source.

    A junction passes on the larger of its own value and the road's weight,
    wherever that improves the next junction.
    """
    g = tables.road_graph(spark, folder)
    offer = F.greatest("src_value", "weight")
    better = F.col("src_value").isNotNull() & (F.col("dst_value").isNull() | (offer < F.col("dst_value")))
    reached = propagate(g, initial=F.when(F.col("id") == source, F.lit(0)), send=F.when(better, offer), merge=F.min)
    return g.vertices.select("id").distinct().join(reached, "id", "left").select("id", F.col("value").alias("heaviest_road"))


def round_trip_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Each junction's area, within which one can drive anywhere and back: its least id and its size."""
    g = tables.road_graph(spark, folder)
    areas = stored(strong_components(g), "areas")
    sizes = stored(areas.groupBy("component").agg(F.count("*").alias("size")), "areas")
    return (areas.join(g.vertices.select("id").distinct(), "id").join(sizes, "component")
            .select("id", F.col("component").alias("area"), "size"))


def farthest_junctions(spark: SparkSession, folder: str, source: int = SOURCE, k: int = 10) -> DataFrame:
    """The k reachable junctions with the highest least cost, ties by smaller id."""
    from edgetables.operators.pagerank import top_ranked
    costs = shortest_costs(spark, folder, source).where(F.col("cost").isNotNull())
    return top_ranked(costs, k, score="cost").select(F.col("rank_no").cast("int"), "id", "cost")


def shortest_cost_report_job(spark: SparkSession, folder: str, out: str | None = None,
                             source: int = SOURCE) -> DataFrame:
    """Whole cost job: least costs from the source, written as one report line per junction."""
    out = out or new_work_folder(spark, "cost-report")
    labels = tables.table(spark, folder, "junctions").select("id", "label")
    costs = write_once(spark, out, "costs", lambda: shortest_costs(spark, folder, source))
    report = costs.join(cost_lines(costs, labels, vertex_label(labels, source)), "id")
    write_once(spark, out, "report", lambda: report.select("line"), text=True)
    return report.select("id", "cost", "line")


def _saved_routes(spark: SparkSession, folder: str, out: str, source: int) -> DataFrame:
    """All chosen routes, written to ``out/routes``; continues a search that was stopped."""
    g = tables.road_graph(spark, folder)
    return write_once(spark, out, "routes", lambda: shortest_routes(g, source, folder=f"{out}/rounds"))


def shortest_route_report_job(spark: SparkSession, folder: str, out: str | None = None,
                              source: int = SOURCE) -> DataFrame:
    """Whole route job: chosen routes from the source, one labelled report line per junction."""
    out = out or new_work_folder(spark, "route-report")
    labels = tables.table(spark, folder, "junctions").select("id", "label")
    routes = _saved_routes(spark, folder, out, source)
    labelled = label_paths(routes.select("id", "cost", "path"), labels)
    report = labelled.join(path_lines(labelled, labels, vertex_label(labels, source)), "id")
    write_once(spark, out, "report", lambda: report.select("line"), text=True)
    return report.select("id", "cost", "path", "line")


def shortest_route_restart(spark: SparkSession, folder: str, out: str | None = None, source: int = SOURCE,
                           first_budget: int = 3) -> DataFrame:
    """The route job stopped after ``first_budget`` rounds and resumed from its saved rounds."""
    out = out or new_work_folder(spark, "route-report")
    shortest_routes(tables.road_graph(spark, folder), source, folder=f"{out}/rounds", round_budget=first_budget)
    return _saved_routes(spark, folder, out, source).select("id", "cost", "path")


# --- the same results stated in SQL (DuckDB), over the tables registered as views by name ---

ROAD_GRAPH_PROFILE_SQL = """
SELECT
  (SELECT count(*) FROM roads) AS roads,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst, weight FROM roads)) AS distinct_roads,
  (SELECT count(*) FROM (SELECT src, dst FROM roads GROUP BY src, dst HAVING count(*) >= 2)) AS parallel_pairs,
  (SELECT count(*) FROM roads WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM roads WHERE weight = 0) AS zero_weight,
  (SELECT count(*) FROM (SELECT src AS id FROM roads UNION SELECT dst FROM roads)
    WHERE id NOT IN (SELECT id FROM junctions)) AS undeclared_endpoints,
  (SELECT count(*) FROM junctions WHERE value IS NULL) AS null_values,
  (SELECT count(*) FROM junctions WHERE label IS NULL) AS null_labels
"""

ROAD_TRIPLETS_SQL = """
SELECT r.src, r.dst, r.weight, s.label AS src_label, s.value AS src_value,
       d.label AS dst_label, d.value AS dst_value
FROM roads r JOIN junctions s ON s.id = r.src JOIN junctions d ON d.id = r.dst
"""

COMPLETED_ROAD_VERTICES_SQL = """
SELECT id, label, value, true AS declared FROM junctions
UNION ALL
SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM roads UNION SELECT dst FROM roads)
WHERE id NOT IN (SELECT id FROM junctions)
"""

INBOUND_LARGER_VALUES_SQL = """
SELECT r.dst AS id, max(s.value) AS msg, count(*) AS n_msgs
FROM roads r JOIN junctions s ON s.id = r.src JOIN junctions d ON d.id = r.dst
WHERE s.value > d.value
GROUP BY r.dst
"""

GRAPH_MAX_VALUE_SQL = "SELECT max(value) AS max_value FROM junctions"

# Largest value reaching each junction: improving values travel along roads until none improves.
UPSTREAM_MAX_VALUE_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM roads),
best(id, v) USING KEY (id) AS (
  SELECT id, value FROM junctions WHERE value IS NOT NULL
  UNION
  (SELECT e.dst, max(b.v)
   FROM best b JOIN edges e ON e.src = b.id
   LEFT JOIN recurring.best AS cur ON cur.id = e.dst
   GROUP BY e.dst
   HAVING max(b.v) > coalesce(max(cur.v), -2147483649)))
SELECT j.id, best.v AS max_value FROM junctions j LEFT JOIN best ON best.id = j.id
"""

# Least id reaching each junction, over junctions and all road endpoints.
LEAST_UPSTREAM_ID_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM roads),
ids AS (SELECT id FROM junctions UNION SELECT src FROM roads UNION SELECT dst FROM roads),
best(id, v) USING KEY (id) AS (
  SELECT id, id FROM ids
  UNION
  (SELECT e.dst, min(b.v)
   FROM best b JOIN edges e ON e.src = b.id
   LEFT JOIN recurring.best AS cur ON cur.id = e.dst
   GROUP BY e.dst
   HAVING min(b.v) < min(cur.v)))
SELECT j.id, best.v AS min_upstream FROM junctions j LEFT JOIN best ON best.id = j.id
"""

# Least total weight from junction 1, relaxing only costs that improve.
LEAST_COSTS_SQL = """
WITH RECURSIVE edges AS (SELECT src, dst, min(weight)::BIGINT AS w FROM roads GROUP BY src, dst),
best(id, cost) USING KEY (id) AS (
  SELECT CAST(1 AS BIGINT), CAST(0 AS BIGINT)
  UNION
  (SELECT e.dst, min(b.cost + e.w)
   FROM best b JOIN edges e ON e.src = b.id
   LEFT JOIN recurring.best AS cur ON cur.id = e.dst
   GROUP BY e.dst
   HAVING min(cur.cost) IS NULL OR min(b.cost + e.w) < min(cur.cost)))
SELECT j.id, best.cost FROM junctions j LEFT JOIN best ON best.id = j.id
"""

UNREACHABLE_JUNCTIONS_SQL = """
WITH RECURSIVE reach(id) AS (
  SELECT CAST(1 AS BIGINT) UNION SELECT r.dst FROM reach JOIN roads r ON r.src = reach.id)
SELECT id, label FROM junctions WHERE id NOT IN (SELECT id FROM reach)
"""

COST_REPORT_LINES_SQL = f"""
WITH c AS ({LEAST_COSTS_SQL}),
s AS (SELECT coalesce(label, CAST(id AS VARCHAR)) AS name FROM junctions WHERE id = 1)
SELECT c.id, 'Minimum cost to get from ' || (SELECT name FROM s) || ' to '
       || coalesce(j.label, CAST(c.id AS VARCHAR)) || ' is '
       || coalesce(CAST(c.cost AS VARCHAR), 'unreachable') AS line
FROM c JOIN junctions j ON j.id = c.id
"""

FARTHEST_JUNCTIONS_SQL = f"""
WITH c AS ({LEAST_COSTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY cost DESC, id) AS INTEGER) AS rank_no, id, cost
FROM c WHERE cost IS NOT NULL ORDER BY cost DESC, id LIMIT 10
"""

# Least possible heaviest road on the way from junction 1.
HEAVIEST_ROADS_SQL = """
WITH RECURSIVE best(id, v) USING KEY (id) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  (SELECT r.dst, min(greatest(b.v, r.weight))
   FROM best b JOIN roads r ON r.src = b.id
   LEFT JOIN recurring.best AS cur ON cur.id = r.dst
   GROUP BY r.dst
   HAVING min(cur.v) IS NULL OR min(greatest(b.v, r.weight)) < min(cur.v)))
SELECT j.id, best.v AS heaviest_road FROM junctions j LEFT JOIN best ON best.id = j.id
"""

# Areas from the full table of which vertex reaches which; for small graphs only.
ROUND_TRIP_AREAS_SQL = """
WITH RECURSIVE ids AS (SELECT id FROM junctions UNION SELECT src FROM roads UNION SELECT dst FROM roads),
reach(a, b) AS (SELECT id, id FROM ids UNION SELECT reach.a, r.dst FROM reach JOIN roads r ON r.src = reach.b)
SELECT x.a AS id, min(x.b) AS area, count(*) AS size
FROM reach x JOIN reach y ON y.a = x.b AND y.b = x.a
WHERE x.a IN (SELECT id FROM junctions) GROUP BY x.a
"""
