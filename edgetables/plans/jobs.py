"""The whole jobs, runnable by name from the command line.

    spark-submit -m edgetables JOB --data FOLDER [--out FOLDER]

or ``python -m edgetables ...`` with a local Spark.  ``--data`` names a
folder of ``<table>.parquet`` files; the link jobs can instead read the raw
tab-separated dumps with ``--article-dump`` and ``--link-dump`` (text files
or folders of them).  JOB is one of:

* ``max_value``      -- spread the largest junction value along roads;
* ``shortest_costs`` -- least road cost from junction 1, as report lines;
* ``shortest_routes``-- least-cost routes from junction 1, as report lines;
* ``social_graph``   -- publish the social graph's vertex and edge tables;
* ``link_sweep``     -- PageRank sweep over the link dumps and its stop points;
* ``top_pages``      -- the ten most central articles with titles.

Results are written under ``--out`` (by default a fresh folder under
``spark.checkpoint.dir``); a few rows of the main result are printed.
"""

from __future__ import annotations

import argparse
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from edgetables.plans import link_queries, road_queries, social_queries
from edgetables.plans.rounds import new_work_folder
from edgetables.sources.dumps import read_lines

JOBS: dict[str, Callable[..., DataFrame]] = {
    "max_value": road_queries.max_value_spread_job,
    "shortest_costs": road_queries.shortest_cost_report_job,
    "shortest_routes": road_queries.shortest_route_report_job,
    "social_graph": social_queries.social_graph_build,
    "link_sweep": link_queries.link_rank_sweep_job,
}
JOB_NAMES = sorted(JOBS) + ["top_pages"]


def run_job(spark: SparkSession, job: str, folder: str | None, out: str | None = None,
            article_dump: str | None = None, link_dump: str | None = None) -> DataFrame:
    """Run one job by name on a data folder (or, for link jobs, on raw dumps) and return its main result."""
    if job not in JOB_NAMES:
        raise ValueError(f"unknown job {job!r}; choose one of {', '.join(JOB_NAMES)}")
    from_dumps = article_dump is not None and link_dump is not None
    if job in ("top_pages", "link_sweep") and from_dumps:
        articles, links = read_lines(spark, article_dump), read_lines(spark, link_dump)
        if job == "link_sweep":
            return link_queries.link_rank_sweep(articles, links, out or new_work_folder(spark, "link-rank-sweep"))
        result = link_queries.top_pages(articles, links)
    elif folder is None:
        raise ValueError("--data is needed unless both dumps are given to a link job")
    elif job == "top_pages":
        result = link_queries.top_pages_job(spark, folder)
    else:
        return JOBS[job](spark, folder, out=out)
    if out:
        result.write.mode("errorifexists").parquet(out)
        result = spark.read.parquet(out)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="edgetables", description="Run one graph job on a data folder.")
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("--data", default=None, help="folder holding the <name>.parquet tables")
    parser.add_argument("--article-dump", default=None, help="raw article dump (id<TAB>title lines)")
    parser.add_argument("--link-dump", default=None, help="raw link dump (src<TAB>dst lines)")
    parser.add_argument("--out", default=None, help="folder for the results")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"edgetables-{args.job}").getOrCreate()
    result = run_job(spark, args.job, args.data, args.out, args.article_dump, args.link_dump)
    result.show(args.show, truncate=False)


def job_dispatch(spark: SparkSession, folder: str, job: str = "max_value") -> DataFrame:
    """Run the job chosen by name (by default the max-value job) and return its result."""
    return run_job(spark, job, folder)
