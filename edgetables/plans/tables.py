"""Access to the graph tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``article_lines``, ``link_lines`` -- raw lines of the article and link dumps;
* ``link_changes`` -- the log of links added and removed after the dumps;
* ``link_snapshots`` -- later link dumps, each link with the time its dump was taken;
* ``junctions``, ``roads`` -- the road graph (valued vertices, weighted edges);
* ``persons``, ``relations`` -- the social graph (string ids, typed edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgetables.operators.graph import PropertyGraph
from edgetables.sources.dumps import parse_articles, parse_links, read_line_table


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def article_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "article_lines"))


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "link_lines"))


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``id, title`` rows of the good article lines (repeats kept)."""
    return parse_articles(article_lines(spark, folder))


def links(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``src, dst`` rows of the good link lines (repeats kept)."""
    return parse_links(link_lines(spark, folder))


def link_graph(spark: SparkSession, folder: str) -> PropertyGraph:
    """The link graph: good article rows as vertices, good link rows as edges."""
    return PropertyGraph(articles(spark, folder), links(spark, folder))


def road_graph(spark: SparkSession, folder: str) -> PropertyGraph:
    """The road graph: junctions (``id, label, value``) and roads (``src, dst, weight``)."""
    return PropertyGraph(table(spark, folder, "junctions"), table(spark, folder, "roads"))


def social_graph(spark: SparkSession, folder: str) -> PropertyGraph:
    """The social graph: persons (``id, name, age``) and relations (``src, dst, relationship``)."""
    return PropertyGraph(table(spark, folder, "persons"), table(spark, folder, "relations"))
