"""Queries and jobs over the social graph (persons with string ids, typed relations).

Ids are compared exactly: case-sensitive, no trimming.  Relationship types
are compared after trimming surrounding white space and lower-casing, so
``'FOLLOW '`` and ``'follow'`` are the same type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetables.functions.ids import normalize_relationship
from edgetables.operators import convergence as conv
from edgetables.operators.components import connected_components, triangle_counts
from edgetables.operators.graph import PropertyGraph, triplets
from edgetables.operators.pagerank import SWEEP_DAMPINGS, SWEEP_ITERATIONS, pagerank, pagerank_rounds, top_ranked
from edgetables.operators.propagate import spread
from edgetables.operators.shared_neighbours import contacts_of_contacts
from edgetables.plans import tables
from edgetables.plans.rounds import new_work_folder, stored
from edgetables.sources.versioned_table import write_once


def _persons(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person rows (exact repeats collapse)."""
    return tables.table(spark, folder, "persons").select("id", "name", "age").distinct()


def _relations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table(spark, folder, "relations").select("src", "dst", "relationship")


def _edges(relations: DataFrame) -> DataFrame:
    """Relations usable as edges: both endpoints present."""
    return relations.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def social_graph_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Form the social graph and publish its vertex and edge tables.

    Writes ``out/vertices`` (distinct person rows), ``out/edges`` (every
    relation row as stored) and ``out/repeated_ids`` (one row: how many ids
    occur on more than one distinct person row).  Returns the vertex table.
    """
    out = out or new_work_folder(spark, "social-graph")
    g = PropertyGraph(_persons(spark, folder), _relations(spark, folder))
    vertices = write_once(spark, out, "vertices", lambda: g.vertices)
    write_once(spark, out, "edges", lambda: g.edges)
    write_once(spark, out, "repeated_ids", lambda: PropertyGraph(vertices, g.edges).repeated_ids().agg(
        F.count(F.lit(1)).alias("repeated_ids")))
    return vertices


def friend_suggestions_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole suggestion job: for every person the ten strangers whom most of their contacts follow or befriend.

    Contacts are those whom a person follows or befriends; whoever a person
    has any relation to is no stranger.  Writes ``out/suggestions`` and returns it.
    """
    def suggestions() -> DataFrame:
        persons = _persons(spark, folder).groupBy("id").agg(F.min("name").alias("name"))
        relations = _edges(_relations(spark, folder))
        contacts = relations.where(normalize_relationship("relationship").isin("friend", "follow"))
        found = contacts_of_contacts(contacts, relations, persons, 10)
        return (found.join(persons.withColumnRenamed("id", "suggested_id"), "suggested_id")
                .select("id", F.col("rank_no").cast("int"), "suggested_id", "name", F.col("shared").cast("long")))
    return write_once(spark, out or new_work_folder(spark, "friend-suggestions"), "suggestions", suggestions)


def relation_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every relation joined with both persons' name and age."""
    g = PropertyGraph(_persons(spark, folder), _relations(spark, folder))
    return triplets(g).select("src", "dst", "relationship", "src_name", "src_age", "dst_name", "dst_age")


def social_graph_check(spark: SparkSession, folder: str) -> DataFrame:
    """Relations with a missing or unknown endpoint, and person ids held by several distinct rows."""
    persons = _persons(spark, folder)
    # Stored, so that a person in very many relations can be split in the joins.
    known = stored(persons.select("id").distinct(), "person-ids")
    rel = _relations(spark, folder)
    ks = known.select(F.col("id").alias("_sid"), F.lit(True).alias("_sk"))
    kd = known.select(F.col("id").alias("_did"), F.lit(True).alias("_dk"))
    checked = (rel.join(ks, rel["src"] == ks["_sid"], "left")
               .join(kd, F.col("dst") == kd["_did"], "left"))
    problem = (F.when(F.col("src").isNull(), "null_src")
               .when(F.col("dst").isNull(), "null_dst")
               .when(F.col("_sk").isNull(), "unknown_src")
               .when(F.col("_dk").isNull(), "unknown_dst"))
    bad = checked.select("src", "dst", "relationship", problem.alias("problem")).where(F.col("problem").isNotNull())
    repeated = (PropertyGraph(persons, rel).repeated_ids()
                .select(F.col("id").alias("src"), F.lit(None).cast("string").alias("dst"),
                        F.lit(None).cast("string").alias("relationship"), F.lit("repeated_id").alias("problem")))
    return bad.unionByName(repeated)


def relation_in_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and relationship type, distinct relating persons and rows."""
    rel = _edges(_relations(spark, folder)).withColumn("relationship", normalize_relationship(F.col("relationship")))
    return (rel.where(F.col("relationship").isNotNull()).groupBy("dst", "relationship")
            .agg(F.count_distinct("src").alias("n_sources"), F.count(F.lit(1)).alias("n_rows")))


def relationship_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct relations and rows per normalised relationship type (NULL type kept)."""
    rel = _relations(spark, folder).withColumn("relationship", normalize_relationship(F.col("relationship")))
    per_triple = rel.groupBy("relationship", "src", "dst").agg(F.count(F.lit(1)).alias("_n"))
    return per_triple.groupBy("relationship").agg(F.count(F.lit(1)).alias("n_relations"),
                                                  F.sum("_n").cast("bigint").alias("n_rows"))


def _follows(spark: SparkSession, folder: str, types=("follow",)) -> DataFrame:
    rel = _edges(_relations(spark, folder))
    return rel.where(normalize_relationship(F.col("relationship")).isin(*types)).select("src", "dst")


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct followers of every person (0 when none)."""
    ids = _persons(spark, folder).select("id").distinct()
    counts = _follows(spark, folder).groupBy(F.col("dst").alias("id")).agg(
        F.count_distinct("src").alias("followers"))
    return ids.join(counts, "id", "left").select("id", F.coalesce("followers", F.lit(0)).cast("bigint")
                                                 .alias("followers"))


def max_age_upstream(spark: SparkSession, folder: str) -> DataFrame:
    """Largest age among each person and everyone reaching them by follow or friend relations."""
    persons = _persons(spark, folder)
    g = PropertyGraph(persons.select("id", "age"), _follows(spark, folder, ("follow", "friend")))
    ages = spread(g, "age", "max")
    ids = persons.select("id").distinct()
    return ids.join(ages, "id", "left").select("id", F.col("spread").alias("max_age"))


def friend_circles(spark: SparkSession, folder: str) -> DataFrame:
    """The circle of each person: everyone joined by friend relations, named by the least id."""
    ids = _persons(spark, folder).select("id").distinct()
    members = stored(connected_components(_follows(spark, folder, ("friend",)).toDF("a", "b")), "circles")
    sizes = stored(members.groupBy("component").agg(F.count("*").alias("size")), "circles")
    found = members.join(sizes, "component").withColumnRenamed("node", "id")
    return ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("circle"),
                                                F.coalesce("size", F.lit(1)).alias("size"))


def social_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How many neighbours each person has, and how many pairs of these are related to each other."""
    ids = _persons(spark, folder).select("id").distinct()
    return (ids.join(triangle_counts(_relations(spark, folder)), "id", "left")
            .select("id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("neighbours", "triangles")]))


def _social_ranks(spark: SparkSession, folder: str, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    persons = _persons(spark, folder).select("id").distinct()
    return pagerank(persons, _edges(_relations(spark, folder)), damping, iterations)


def social_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (0.85, 10 iterations) of every person over all relations."""
    return _social_ranks(spark, folder)


def social_top_ranked(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most central persons with a name and age from one of their rows."""
    top = top_ranked(_social_ranks(spark, folder), k)
    props = (_persons(spark, folder).groupBy("id")
             .agg(F.min(F.struct("name", "age")).alias("_p")))
    return (top.join(props, "id", "left")
            .select(F.col("rank_no").cast("int"), "id", F.col("_p.name").alias("name"),
                    F.col("_p.age").alias("age"), "pagerank"))


def social_pagerank_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 rank mass over the damping by iteration grid, with each damping's stop row flagged."""
    from edgetables.plans.link_queries import sweep_grid
    persons = _persons(spark, folder).select("id").distinct()
    run = pagerank_rounds(persons, _edges(_relations(spark, folder)), SWEEP_DAMPINGS, max(SWEEP_ITERATIONS))
    grid = conv.sweep_percent_change(sweep_grid(run))
    return conv.stop_flags(grid).select("damping", "iteration", "mass", "pct_change", "stop")


# --- the same results stated in SQL (DuckDB), over the tables registered as views by name ---

DISTINCT_PERSONS_SQL = "SELECT DISTINCT id, name, age FROM persons"

RELATION_TRIPLETS_SQL = """
WITH p AS (SELECT DISTINCT id, name, age FROM persons)
SELECT r.src, r.dst, r.relationship, s.name AS src_name, s.age AS src_age,
       d.name AS dst_name, d.age AS dst_age
FROM relations r JOIN p s ON s.id = r.src JOIN p d ON d.id = r.dst
"""

SOCIAL_GRAPH_PROBLEMS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM persons)
SELECT src, dst, relationship,
       CASE WHEN src IS NULL THEN 'null_src' WHEN dst IS NULL THEN 'null_dst'
            WHEN src NOT IN (SELECT id FROM ids) THEN 'unknown_src' ELSE 'unknown_dst' END AS problem
FROM relations
WHERE src IS NULL OR dst IS NULL OR src NOT IN (SELECT id FROM ids) OR dst NOT IN (SELECT id FROM ids)
UNION ALL
SELECT id, NULL, NULL, 'repeated_id'
FROM (SELECT DISTINCT id, name, age FROM persons) GROUP BY id HAVING count(*) > 1
"""

RELATION_IN_COUNTS_SQL = """
SELECT dst, lower(trim(relationship, ' ' || chr(9) || chr(10) || chr(13))) AS relationship,
       count(DISTINCT src) AS n_sources, count(*) AS n_rows
FROM relations WHERE src IS NOT NULL AND dst IS NOT NULL AND relationship IS NOT NULL
GROUP BY 1, 2
"""

RELATIONSHIP_COUNTS_SQL = """
WITH r AS (SELECT src, dst, lower(trim(relationship, ' ' || chr(9) || chr(10) || chr(13))) AS relationship
           FROM relations)
SELECT relationship, count(*) AS n_relations, sum(n)::BIGINT AS n_rows
FROM (SELECT relationship, src, dst, count(*) AS n FROM r GROUP BY ALL) GROUP BY relationship
"""

FOLLOWER_COUNTS_SQL = """
WITH f AS (SELECT src, dst FROM relations
           WHERE src IS NOT NULL AND dst IS NOT NULL
             AND lower(trim(relationship, ' ' || chr(9) || chr(10) || chr(13))) = 'follow')
SELECT p.id, count(DISTINCT f.src) AS followers
FROM (SELECT DISTINCT id FROM persons) p LEFT JOIN f ON f.dst = p.id GROUP BY p.id
"""

# Largest age reaching each person over follow and friend relations.
UPSTREAM_MAX_AGE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT src, dst FROM relations
  WHERE src IS NOT NULL AND dst IS NOT NULL
    AND lower(trim(relationship, ' ' || chr(9) || chr(10) || chr(13))) IN ('follow', 'friend')),
ages AS (SELECT id, max(age) AS age FROM persons GROUP BY id),
best(id, v) USING KEY (id) AS (
  SELECT id, age FROM ages WHERE age IS NOT NULL
  UNION
  (SELECT e.dst, max(b.v)
   FROM best b JOIN edges e ON e.src = b.id
   LEFT JOIN recurring.best AS cur ON cur.id = e.dst
   GROUP BY e.dst
   HAVING max(b.v) > coalesce(max(cur.v), -2147483649)))
SELECT a.id, best.v AS max_age FROM ages a LEFT JOIN best ON best.id = a.id
"""

# Circles as the least id that friend relations lead to, in either direction.
FRIEND_CIRCLES_SQL = """
WITH RECURSIVE friends AS (
  SELECT src, dst FROM relations
  WHERE src IS NOT NULL AND dst IS NOT NULL
    AND lower(trim(relationship, ' ' || chr(9) || chr(10) || chr(13))) = 'friend'),
edges AS (SELECT src, dst FROM friends UNION SELECT dst, src FROM friends),
ids AS (SELECT id FROM persons UNION SELECT src FROM edges),
best(id, v) USING KEY (id) AS (
  SELECT id, id FROM ids
  UNION
  (SELECT e.dst, min(b.v)
   FROM best b JOIN edges e ON e.src = b.id
   LEFT JOIN recurring.best AS cur ON cur.id = e.dst
   GROUP BY e.dst
   HAVING min(b.v) < min(cur.v))),
sizes AS (SELECT v, count(*) AS size FROM best GROUP BY v)
SELECT best.id, best.v AS circle, size FROM best JOIN sizes USING (v) WHERE best.id IN (SELECT id FROM persons)
"""

SOCIAL_TRIANGLES_SQL = """
WITH n AS (SELECT src AS a, dst AS b FROM relations WHERE src <> dst UNION SELECT dst, src FROM relations WHERE src <> dst),
triangles AS (SELECT x.a AS id, count(*) AS n FROM n x JOIN n y ON y.a = x.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b
              GROUP BY x.a)
SELECT p.id, (SELECT count(*) FROM n WHERE n.a = p.id) AS neighbours, coalesce(t.n, 0) AS triangles
FROM (SELECT DISTINCT id FROM persons) p LEFT JOIN triangles t ON t.id = p.id
"""

FRIEND_SUGGESTIONS_SQL = r"""
WITH known AS (SELECT DISTINCT src, dst FROM relations WHERE src IS NOT NULL AND dst IS NOT NULL),
c AS (SELECT DISTINCT src, dst FROM relations WHERE src IS NOT NULL AND dst IS NOT NULL
      AND lower(regexp_replace(relationship, '^\s+|\s+$', '', 'g')) IN ('friend', 'follow')),
p AS (SELECT id, min(name) AS name FROM persons GROUP BY id),
s AS (SELECT a.src AS id, b.dst AS suggested_id, count(*) AS shared FROM c a JOIN c b ON a.dst = b.src
      WHERE a.src <> b.dst GROUP BY 1, 2),
k AS (SELECT s.*, p.name, row_number() OVER (PARTITION BY s.id ORDER BY shared DESC, suggested_id) AS rank_no
      FROM s JOIN p ON p.id = suggested_id
      WHERE s.id IN (SELECT id FROM persons) AND (s.id, suggested_id) NOT IN (SELECT (src, dst) FROM known))
SELECT id, CAST(rank_no AS INTEGER) AS rank_no, suggested_id, name, shared FROM k WHERE rank_no <= 10
"""
