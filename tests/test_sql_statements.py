"""Each query with a fixed answer, compared with the same result stated in SQL and run by DuckDB."""

import datetime

import duckdb
import pytest

from edgetables.plans import change_queries as C
from edgetables.plans import link_queries as L
from edgetables.plans import road_queries as R
from edgetables.plans import social_queries as S

TABLES = ["article_lines", "link_lines", "link_changes", "junctions", "roads", "persons", "relations", "link_snapshots"]

SINGLE_PASS = [
    (L.parse_article_lines, L.PARSED_ARTICLES_SQL),
    (L.parse_link_lines, L.PARSED_LINKS_SQL),
    (L.article_line_errors, L.ARTICLE_LINE_ERRORS_SQL),
    (L.link_line_errors, L.LINK_LINE_ERRORS_SQL),
    (L.conflicting_article_titles, L.CONFLICTING_TITLES_SQL),
    (L.link_dump_integrity, L.LINK_DUMP_PROFILE_SQL),
    (L.dangling_link_endpoints, L.DANGLING_ENDPOINTS_SQL),
    (L.complete_link_vertices, L.COMPLETED_LINK_VERTICES_SQL),
    (L.link_degrees, L.LINK_DEGREES_SQL),
    (L.transition_weights, L.TRANSITION_WEIGHTS_SQL),
    (L.link_dump_load, L.LINK_DUMP_LOAD_SQL),
    (C.merge_link_changes, C.CURRENT_LINKS_SQL),
    (C.link_refresh_job, C.LINK_CORRECTIONS_SQL),
    (C.link_history_job, C.LINK_HISTORY_SQL),
    (C.late_link_changes, C.LATE_CHANGES_SQL),
    (C.most_changed_links, C.MOST_CHANGED_LINKS_SQL),
    (C.stream_link_change_counts, C.HOURLY_CHANGE_COUNTS_SQL),
    (C.stream_in_degree, C.IN_DEGREE_SQL),
    (R.road_graph_check, R.ROAD_GRAPH_PROFILE_SQL),
    (R.road_triplets, R.ROAD_TRIPLETS_SQL),
    (R.complete_road_vertices, R.COMPLETED_ROAD_VERTICES_SQL),
    (R.inbound_max_neighbour_value, R.INBOUND_LARGER_VALUES_SQL),
    (R.graph_max_value, R.GRAPH_MAX_VALUE_SQL),
    (S.social_graph_build, S.DISTINCT_PERSONS_SQL),
    (S.relation_triplets, S.RELATION_TRIPLETS_SQL),
    (S.social_graph_check, S.SOCIAL_GRAPH_PROBLEMS_SQL),
    (S.relation_in_counts, S.RELATION_IN_COUNTS_SQL),
    (S.relationship_counts, S.RELATIONSHIP_COUNTS_SQL),
    (S.follower_counts, S.FOLLOWER_COUNTS_SQL),
    (S.social_triangles, S.SOCIAL_TRIANGLES_SQL),
    (L.related_articles_job, L.RELATED_ARTICLES_SQL),
    (S.friend_suggestions_job, S.FRIEND_SUGGESTIONS_SQL),
]

ITERATIVE = [
    (L.hops_to_start_page, L.HOPS_TO_START_PAGE_SQL),
    (C.stream_link_changes_upsert, C.CURRENT_LINKS_SQL),
    (R.propagate_max, R.UPSTREAM_MAX_VALUE_SQL),
    (R.least_upstream_id, R.LEAST_UPSTREAM_ID_SQL),
    (R.shortest_costs, R.LEAST_COSTS_SQL),
    (R.unreachable_junctions, R.UNREACHABLE_JUNCTIONS_SQL),
    (R.route_cost_report, R.COST_REPORT_LINES_SQL),
    (R.heaviest_roads, R.HEAVIEST_ROADS_SQL),
    (R.round_trip_areas, R.ROUND_TRIP_AREAS_SQL),
    (S.friend_circles, S.FRIEND_CIRCLES_SQL),
    (S.max_age_upstream, S.UPSTREAM_MAX_AGE_SQL),
]


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(x) for x in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(records):
    return sorted((tuple(normalize(x) for x in r) for r in records), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", SINGLE_PASS, ids=[q.__name__ for q, _ in SINGLE_PASS])
def test_single_pass_queries(spark, data_dir, folder, query, sql):
    path = f"{data_dir}/{folder}"
    assert rows(query(spark, path).collect()) == rows(duck(path, sql))


@pytest.mark.parametrize("query,sql", ITERATIVE, ids=[q.__name__ for q, _ in ITERATIVE])
def test_iterative_queries_on_odd_tables(spark, data_dir, query, sql):
    path = f"{data_dir}/odd"
    assert rows(query(spark, path).collect()) == rows(duck(path, sql))
