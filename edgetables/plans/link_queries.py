"""Queries and jobs over the link graph of the article and link dumps.

Each public function takes ``(spark, folder)`` -- ``folder`` being a data
folder as described in :mod:`edgetables.plans.tables` -- and returns a
DataFrame.  Jobs that write results put them in a fresh folder under the
session's checkpoint root unless an ``out`` folder is given.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from edgetables.operators import convergence as conv
from edgetables.operators.graph import PropertyGraph, complete_vertices, degrees
from edgetables.operators.graph import transition_weights as edge_transition_weights
from edgetables.operators.iterate import EdgeIndex, relax
from edgetables.operators.pagerank import (SWEEP_DAMPINGS, SWEEP_ITERATIONS, RankRun, pagerank, pagerank_converged,
                                           pagerank_rounds)
from edgetables.operators.profiles import one_row
from edgetables.operators.shared_neighbours import most_similar_targets
from edgetables.plans import tables
from edgetables.plans.rounds import RoundStore, new_work_folder, stored
from edgetables.sources import dumps
from edgetables.sources.versioned_table import run_once, write_once

# The hub article that the hop counts lead to.
START_PAGE = 1


# --- parsing and quarantine ------------------------------------------------

def parse_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``id, title`` of every good article line (bad lines skipped)."""
    return tables.articles(spark, folder)


def parse_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``src, dst`` of every good link line (bad lines skipped)."""
    return tables.links(spark, folder)


def article_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """``line, reason`` for every unreadable article line."""
    return dumps.article_errors(tables.article_lines(spark, folder))


def link_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """``line, reason`` for every unreadable link line."""
    return dumps.link_errors(tables.link_lines(spark, folder))


def parse_article_lines_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed articles; the read fails on the first unreadable line."""
    return dumps.parse_articles_strict(tables.article_lines(spark, folder))


def parse_link_lines_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed links; the read fails on the first unreadable line."""
    return dumps.parse_links_strict(tables.link_lines(spark, folder))


def link_dump_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load both dumps to typed tables plus a quarantine; returns the typed links."""
    out = out or new_work_folder(spark, "dump-load")
    paths = dumps.load_dumps(tables.article_lines(spark, folder), tables.link_lines(spark, folder), out)
    return spark.read.parquet(paths.links)


# --- profiles --------------------------------------------------------------

def conflicting_article_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids declared with two or more distinct titles."""
    return (tables.articles(spark, folder).groupBy("id")
            .agg(F.count_distinct("title").alias("n_titles"), F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_titles") >= 2))


def link_dump_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: bad lines, parallel and self links, undeclared ids, sinks, unlinked articles."""
    a = dumps.classify_article_lines(tables.article_lines(spark, folder))
    lk = dumps.classify_link_lines(tables.link_lines(spark, folder))
    bad_a = a.agg(F.count_if(F.col("reason").isNotNull()).alias("article_lines_bad"))
    good_links = lk.where(F.col("reason").isNull()).select("src", "dst")
    link_stats = good_links.agg(F.count(F.lit(1)).alias("links"),
                                F.count_if(F.col("src") == F.col("dst")).alias("self_links"))
    bad_l = lk.agg(F.count_if(F.col("reason").isNotNull()).alias("link_lines_bad"))
    distinct_links = good_links.distinct().agg(F.count(F.lit(1)).alias("distinct_links"))
    declared = a.where(F.col("reason").isNull()).select("id").distinct()
    deg = degrees(PropertyGraph(declared, good_links)).join(
        declared.withColumn("_declared", F.lit(True)), "id", "left")
    ends = deg.agg(
        F.count_if(F.col("_declared").isNull()).alias("undeclared_endpoints"),
        F.count_if(F.col("_declared") & (F.col("out_degree") == 0)).alias("sinks"),
        F.count_if(F.col("_declared") & (F.col("in_degree") == 0)).alias("no_in_links"))
    return one_row([bad_a, bad_l, link_stats, distinct_links, ends], [
        "article_lines_bad", "link_lines_bad", "links", "distinct_links", "self_links",
        "undeclared_endpoints", "sinks", "no_in_links"])


def dangling_link_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Ids used by good links but declared by no good article line, with use counts."""
    declared = tables.articles(spark, folder).select("id").distinct()
    uses = (tables.links(spark, folder)
            .select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("s"), F.lit(0).alias("d")),
                                      F.struct(F.col("dst").alias("id"), F.lit(0).alias("s"), F.lit(1).alias("d"))))
                    .alias("u")).select("u.*")
            .groupBy("id").agg(F.sum("s").cast("bigint").alias("as_src"), F.sum("d").cast("bigint").alias("as_dst")))
    return uses.join(declared, "id", "left_anti")


def _one_title(articles: DataFrame) -> DataFrame:
    """One title per article id (the least, so the choice is stable)."""
    return articles.groupBy("id").agg(F.min("title").alias("title"))


def complete_link_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every article id and link endpoint, undeclared ones flagged with a NULL title."""
    g = PropertyGraph(_one_title(tables.articles(spark, folder)), tables.links(spark, folder))
    return complete_vertices(g).vertices.select("id", "declared", "title")


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree of every article id and link endpoint."""
    g = PropertyGraph(tables.articles(spark, folder).select("id"), tables.links(spark, folder))
    return degrees(g)


def transition_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each good link row weighted by one over its source's out-degree."""
    return edge_transition_weights(tables.links(spark, folder))


def approx_in_degree_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate in-degree quantiles of declared articles (relative rank error 1/accuracy)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    declared = tables.articles(spark, folder).select("id").distinct()
    indeg = tables.links(spark, folder).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    per_article = declared.join(indeg, "id", "left").select(F.coalesce("d", F.lit(0)).alias("d"))
    summary = per_article.agg(F.percentile_approx("d", qs, accuracy).alias("v"),
                              F.count(F.lit(1)).alias("n_articles"))
    return summary.select(F.posexplode("v").alias("i", "value"), "n_articles").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"), "n_articles")


def approx_distinct_linkers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct linking sources per target."""
    return distinct_sources(tables.links(spark, folder))


def distinct_sources(edges: DataFrame) -> DataFrame:
    """``dst, n_linkers``: distinct ``src`` per ``dst`` (a self-link counts its source).

    Removing repeated pairs spreads the links of a hub over all tasks, and the
    count per target is summed per task before the shuffle, so a hub costs no
    more than any other target and every count is exact.
    """
    return edges.select("dst", "src").distinct().groupBy("dst").agg(F.count(F.lit(1)).cast("double").alias("n_linkers"))


# --- hops ------------------------------------------------------------------

def hops_to(g: PropertyGraph, target, max_rounds: int | None = None) -> DataFrame:
    """``id, hops``: fewest edges from each declared vertex to ``target`` (NULL if none).

    A breadth-first search from the target over reversed edges, so each
    round touches only the vertices first reached in the round before.
    """
    reversed_edges = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
    index = EdgeIndex(reversed_edges)
    try:
        seeds = g.vertices.sparkSession.range(1).select(
            F.lit(target).cast(g.vertices.schema["id"].dataType).alias("id"), F.lit(0).alias("best"))
        reached = relax(seeds, index, lambda: F.col("best") + 1, "min", IntegerType(), max_rounds=max_rounds)
        return (g.vertices.select("id").distinct().join(reached, "id", "left")
                .select("id", F.col("best").alias("hops")))
    finally:
        index.release()


def hops_to_start_page(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest links from every declared article to the hub article."""
    return hops_to(tables.link_graph(spark, folder), START_PAGE)


# --- PageRank --------------------------------------------------------------

def _rank_table(spark: SparkSession, folder: str, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    g = tables.link_graph(spark, folder)
    return pagerank(g.vertices.select("id"), g.edges, damping, iterations)


def _top_ranks(articles: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """``rank_no, id, pagerank`` of the k articles with the highest PageRank (0.85, 10 iterations)."""
    top = pagerank_rounds(articles.select("id"), links, [0.85], 10).top(k)
    return top.select(F.col("rank_no").cast("int"), "id", "pagerank")


def link_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (0.85, 10 iterations) of every declared article, with a title."""
    ranks = _rank_table(spark, folder)
    return ranks.join(_one_title(tables.articles(spark, folder)), "id").select("id", "title", "pagerank")


def link_rank_by_damping(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (10 iterations) of every declared article, one column per damping of the sweep."""
    g = tables.link_graph(spark, folder)
    run = pagerank_rounds(g.vertices.select("id"), g.edges, SWEEP_DAMPINGS, 10)
    return run.scaled_side_by_side([f"rank_{round(100 * d):03d}" for d in SWEEP_DAMPINGS])


def top_ranked_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k declared articles with the highest PageRank, ties by smaller id."""
    g = tables.link_graph(spark, folder)
    return _top_ranks(g.vertices, g.edges, k)


def top_rank_mass(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Sum of the k highest PageRank values among declared articles."""
    return top_ranked_pages(spark, folder, k).agg(F.sum("pagerank").alias("mass"))


def top_pages_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most central articles by PageRank (0.85, 10 iterations), with titles."""
    return top_pages(tables.article_lines(spark, folder), tables.link_lines(spark, folder), k)


def top_pages(article_lines: DataFrame, link_lines: DataFrame, k: int = 10) -> DataFrame:
    """``rank_no, id, title, pagerank`` of the k most central articles of two raw dumps."""
    articles = dumps.parse_articles(article_lines)
    top = stored(_top_ranks(articles, dumps.parse_links(link_lines), k), "top-pages")
    return (top.join(_one_title(articles.join(F.broadcast(top), "id", "left_semi")), "id", "left")
            .select("rank_no", "id", "title", "pagerank"))


def run_sweep(g: PropertyGraph, store: RoundStore | None = None, round_budget: int | None = None,
              dampings=SWEEP_DAMPINGS, iterations=SWEEP_ITERATIONS, k: int = 10) -> RankRun | None:
    """Run the damping-by-iteration sweep as one loop with a top-k mass per round."""
    return pagerank_rounds(g.vertices.select("id"), g.edges, dampings, max(iterations), store=store,
                           round_budget=round_budget)


def sweep_grid(run: RankRun, iterations=SWEEP_ITERATIONS, k: int = 10) -> DataFrame:
    """``damping, iteration, mass`` for the sweep's iteration counts."""
    return (run.grid(k, first_round=min(iterations)).where(F.col("iteration") <= max(iterations))
            .select(F.col("damping").cast("double"), F.col("iteration").cast("int"),
                    F.col("mass").cast("double")))


def settled_sweep(g: PropertyGraph, dampings=SWEEP_DAMPINGS, iterations=SWEEP_ITERATIONS) -> tuple[RankRun, DataFrame]:
    """The sweep up to where every damping has settled, and each damping's stop row.

    Later iterations cannot change the first one that settles.  Looking for it
    costs about as much as a round of a small graph, so it is done after every third.
    """
    first, last = min(iterations), max(iterations)

    def settled(run: RankRun) -> bool:
        nonlocal stops
        if run.rounds < last and (run.rounds <= first or (run.rounds - first) % 3 != 2):
            return False
        stops = stored(conv.convergence(conv.sweep_percent_change(sweep_grid(run, iterations))), "stops")
        return not stops.where("not converged").head(1)

    stops = None
    run = pagerank_rounds(g.vertices.select("id"), g.edges, dampings, last, enough=settled)
    return run, stops


def _sweep(spark: SparkSession, folder: str) -> RankRun:
    return run_sweep(tables.link_graph(spark, folder))


def pagerank_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 rank mass for every damping 0.70..0.90 and iteration count 5..19."""
    return sweep_grid(_sweep(spark, folder))


def sweep_percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep grid with the percent change from the previous iteration count."""
    return conv.sweep_percent_change(pagerank_sweep(spark, folder))


def pagerank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per damping, the first iteration count whose mass changes by under 0.5 percent."""
    return settled_sweep(tables.link_graph(spark, folder))[1]


def pagerank_convergence_carry_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Stop rows under a comparison baseline carried across dampings."""
    return conv.convergence_carry_baseline(pagerank_sweep(spark, folder))


def pagerank_at_convergence(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ranks of every declared article at each damping's stop iteration, written by damping."""
    run, stops = settled_sweep(tables.link_graph(spark, folder))
    ranks = run.ranks_at([(r["damping"], r["iteration"]) for r in stops.collect()])
    out = out or new_work_folder(spark, "converged-ranks")
    ranks.write.mode("errorifexists").partitionBy("damping").parquet(out)
    return spark.read.parquet(out).select(F.col("damping").cast("double"), "iteration", "id", "pagerank")


def sweep_top_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k top-ranked declared articles in every sweep cell."""
    return _sweep(spark, folder).top(k, [(d, i) for d in SWEEP_DAMPINGS for i in SWEEP_ITERATIONS]).select(
        "damping", "iteration", F.col("rank_no").cast("int"), "id", "pagerank")


def pagerank_converged_ranks(spark: SparkSession, folder: str, tolerance: float = 1e-4) -> DataFrame:
    """PageRank (damping 0.85) at its fixed point, within a relative tolerance."""
    g = tables.link_graph(spark, folder)
    return pagerank_converged(g.vertices.select("id"), g.edges, 0.85, tolerance)


# --- whole jobs -----------------------------------------------------------

def link_rank_sweep(lines_articles: DataFrame, lines_links: DataFrame, out: str,
                    round_budget: int | None = None) -> DataFrame | None:
    """The whole link sweep job, resumable, writing everything under ``out``.

    Parses both dumps into typed tables with a quarantine, runs the sweep
    with its round state saved under ``out/rounds``, then writes the full
    grid (``out/grid``) and the per-damping stop rows (``out/stops``).
    Rerunning with the same ``out`` resumes after the last completed step;
    ``round_budget`` limits the rounds of one call (None is returned when the
    budget runs out before the sweep is done).
    """
    spark = lines_articles.sparkSession
    loaded, _ = run_once(spark, out, "tables", lambda path: asdict(dumps.load_dumps(lines_articles, lines_links, path)))
    g = PropertyGraph(spark.read.parquet(f"{loaded}/articles"), spark.read.parquet(f"{loaded}/links"))
    run = run_sweep(g, RoundStore(spark, f"{out}/rounds"), round_budget=round_budget)
    if run is None:
        return None
    grid = write_once(spark, out, "grid", lambda: sweep_grid(run))
    return write_once(spark, out, "stops", lambda: conv.convergence(conv.sweep_percent_change(grid)).select(
        "damping", "iteration", "mass", "converged"))


def link_rank_sweep_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole link job: parse both dumps, sweep PageRank, and find where the top-10 mass settles."""
    out = out or new_work_folder(spark, "link-rank-sweep")
    return link_rank_sweep(tables.article_lines(spark, folder), tables.link_lines(spark, folder), out)


def link_rank_sweep_restart(spark: SparkSession, folder: str, out: str | None = None,
                            first_budget: int = 7) -> DataFrame:
    """The link job stopped after ``first_budget`` rounds, then rerun to finish from saved rounds."""
    out = out or new_work_folder(spark, "link-rank-sweep")
    a, lk = tables.article_lines(spark, folder), tables.link_lines(spark, folder)
    partial = link_rank_sweep(a, lk, out, round_budget=first_budget)
    if partial is not None:
        return partial
    return link_rank_sweep(a, lk, out)


def related_articles_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole "see also" job: for every article the ten that are linked from the most similar places.

    Writes ``out/related_articles`` and returns it: the related articles in
    order, each with a title and its similarity, the share of common linkers.
    """
    def related() -> DataFrame:
        titles = _one_title(tables.articles(spark, folder))
        links = tables.links(spark, folder).join(titles.select(F.col("id").alias("dst")), "dst", "left_semi")
        found = most_similar_targets(links, 10)
        return (found.join(titles.select(F.col("id").alias("related_id"), "title"), "related_id")
                .select("id", F.col("rank_no").cast("int"), "related_id", "title", "similarity"))
    return write_once(spark, out or new_work_folder(spark, "related-articles"), "related_articles", related)


# --- the same results stated in SQL (DuckDB), over the tables registered as views by name ---

# Article lines split at tabs with the parsed id, the title and the reason a line is unreadable.
CLASSIFIED_ARTICLE_LINES_SQL = """
SELECT line, id, title,
       CASE WHEN line = '' THEN 'blank' WHEN id IS NULL THEN 'bad_id'
            WHEN NOT has_title THEN 'no_title' END AS reason
FROM (
  SELECT line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         f[2] AS title,
         len(list_filter(list_slice(f, 2, len(f)), lambda x: x <> '')) > 0 AS has_title
  FROM (SELECT line, string_split(line, chr(9)) AS f FROM article_lines))
"""

# Link lines split at tabs with parsed endpoints and the reason a line is unreadable.
CLASSIFIED_LINK_LINES_SQL = """
SELECT line, src, dst,
       CASE WHEN line = '' THEN 'blank' WHEN src IS NULL THEN 'bad_src'
            WHEN dst_text IS NULL OR dst_text = '' THEN 'no_dst'
            WHEN dst IS NULL THEN 'bad_dst' END AS reason
FROM (
  SELECT line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
         f[2] AS dst_text,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM (SELECT line, string_split(line, chr(9)) AS f FROM link_lines))
"""

_WITH_PARSED = f"""
WITH ca AS ({CLASSIFIED_ARTICLE_LINES_SQL}),
     cl AS ({CLASSIFIED_LINK_LINES_SQL}),
     arts AS (SELECT id, title FROM ca WHERE reason IS NULL),
     links AS (SELECT src, dst FROM cl WHERE reason IS NULL)
"""

PARSED_ARTICLES_SQL = _WITH_PARSED + "SELECT id, title FROM arts"
PARSED_LINKS_SQL = _WITH_PARSED + "SELECT src, dst FROM links"
ARTICLE_LINE_ERRORS_SQL = _WITH_PARSED + "SELECT line, reason FROM ca WHERE reason IS NOT NULL"
LINK_LINE_ERRORS_SQL = _WITH_PARSED + "SELECT line, reason FROM cl WHERE reason IS NOT NULL"

CONFLICTING_TITLES_SQL = _WITH_PARSED + """
SELECT id, count(DISTINCT title) AS n_titles, count(*) AS n_lines
FROM arts GROUP BY id HAVING count(DISTINCT title) >= 2
"""

LINK_DUMP_PROFILE_SQL = _WITH_PARSED + """,
declared AS (SELECT DISTINCT id FROM arts),
ends AS (SELECT src AS id FROM links UNION SELECT dst FROM links)
SELECT
  (SELECT count(*) FROM ca WHERE reason IS NOT NULL) AS article_lines_bad,
  (SELECT count(*) FROM cl WHERE reason IS NOT NULL) AS link_lines_bad,
  (SELECT count(*) FROM links) AS links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)) AS distinct_links,
  (SELECT count(*) FROM links WHERE src = dst) AS self_links,
  (SELECT count(*) FROM ends WHERE id NOT IN (SELECT id FROM declared)) AS undeclared_endpoints,
  (SELECT count(*) FROM declared WHERE id NOT IN (SELECT src FROM links)) AS sinks,
  (SELECT count(*) FROM declared WHERE id NOT IN (SELECT dst FROM links)) AS no_in_links
"""

DANGLING_ENDPOINTS_SQL = _WITH_PARSED + """,
uses AS (SELECT src AS id, 1 AS s, 0 AS d FROM links UNION ALL SELECT dst, 0, 1 FROM links)
SELECT id, sum(s)::BIGINT AS as_src, sum(d)::BIGINT AS as_dst FROM uses
WHERE id NOT IN (SELECT id FROM arts) GROUP BY id
"""

COMPLETED_LINK_VERTICES_SQL = _WITH_PARSED + """
SELECT id, true AS declared, min(title) AS title FROM arts GROUP BY id
UNION ALL
SELECT id, false, NULL FROM (SELECT src AS id FROM links UNION SELECT dst FROM links)
WHERE id NOT IN (SELECT id FROM arts)
"""

LINK_DEGREES_SQL = _WITH_PARSED + """,
ids AS (SELECT id FROM arts UNION SELECT src FROM links UNION SELECT dst FROM links)
SELECT ids.id,
       coalesce((SELECT count(*) FROM links WHERE links.src = ids.id), 0) AS out_degree,
       coalesce((SELECT count(*) FROM links WHERE links.dst = ids.id), 0) AS in_degree
FROM ids
"""

TRANSITION_WEIGHTS_SQL = _WITH_PARSED + """
SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS weight FROM links
"""

# Breadth-first search backwards from article 1; each id keeps its first (least) hop count.
HOPS_TO_START_PAGE_SQL = _WITH_PARSED + """,
edges AS (SELECT DISTINCT src, dst FROM links),
hops AS (
  WITH RECURSIVE h(id, hops) USING KEY (id) AS (
    SELECT CAST(1 AS BIGINT), 0
    UNION
    (SELECT e.src, min(h.hops) + 1
     FROM h JOIN edges e ON e.dst = h.id
     LEFT JOIN recurring.h AS seen ON seen.id = e.src
     WHERE seen.id IS NULL
     GROUP BY e.src))
  SELECT * FROM h)
SELECT a.id, hops.hops FROM (SELECT DISTINCT id FROM arts) a LEFT JOIN hops ON hops.id = a.id
"""

LINK_DUMP_LOAD_SQL = PARSED_LINKS_SQL

RELATED_ARTICLES_SQL = f"""
WITH titles AS (SELECT id, min(title) AS title FROM ({PARSED_ARTICLES_SQL}) GROUP BY id),
l AS (SELECT DISTINCT src, dst FROM ({PARSED_LINKS_SQL}) WHERE dst IN (SELECT id FROM titles)),
n AS (SELECT dst, count(*) AS n FROM l GROUP BY dst),
pairs AS (SELECT a.dst AS id, b.dst AS related_id, count(*) AS shared FROM l a JOIN l b ON a.src = b.src AND a.dst <> b.dst
         GROUP BY 1, 2),
r AS (SELECT id, related_id, shared / (x.n + y.n - shared) AS similarity
      FROM pairs JOIN n x ON x.dst = id JOIN n y ON y.dst = related_id),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id) AS rank_no FROM r)
SELECT k.id, CAST(rank_no AS INTEGER) AS rank_no, related_id, title, similarity
FROM k JOIN titles t ON t.id = related_id WHERE rank_no <= 10
"""
