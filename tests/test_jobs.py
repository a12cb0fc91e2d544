"""Whole jobs, run again with the same output folder and stopped between their steps."""

import pytest

from edgetables.plans import jobs, link_queries
from edgetables.sources.versioned_table import CommitLog


@pytest.mark.parametrize("job", ["shortest_costs", "shortest_routes", "social_graph"])
def test_a_second_run_reads_the_first_one_s_results(spark, data_dir, scratch, job):
    first = sorted(map(str, jobs.run_job(spark, job, f"{data_dir}/sf0.001", out=scratch).collect()))
    assert first == sorted(map(str, jobs.run_job(spark, job, f"{data_dir}/sf0.001", out=scratch).collect()))


def test_the_sweep_goes_on_wherever_it_stopped(spark, scratch, monkeypatch):
    articles = spark.createDataFrame([(f"{i}\tA{i}",) for i in range(1, 8)], "line string")
    links = spark.createDataFrame([(f"{i}\t{i * 3 % 7 + 1}",) for i in range(1, 8)] + [("1\t2",)], "line string")
    add, steps = CommitLog.add, []

    class Stopped(Exception):
        pass

    def stop_after_each_write(self, record):
        if self.folder not in steps:
            steps.append(self.folder)
            raise Stopped
        add(self, record)
    monkeypatch.setattr(CommitLog, "add", stop_after_each_write)
    for _ in range(3):
        with pytest.raises(Stopped):
            link_queries.link_rank_sweep(articles, links, f"{scratch}/stopped")
    stopped = link_queries.link_rank_sweep(articles, links, f"{scratch}/stopped").orderBy("damping").collect()
    monkeypatch.undo()
    whole = link_queries.link_rank_sweep(articles, links, f"{scratch}/whole").orderBy("damping").collect()
    assert [s.rsplit("/", 1)[1] for s in steps] == ["tables", "grid", "stops"]
    assert [(r["damping"], r["iteration"], r["converged"]) for r in stopped] == [(r["damping"], r["iteration"], r["converged"]) for r in whole]
