import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from edgetables.sources import dumps


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_article_lines_parse_and_reasons(spark):
    # Made-up dump lines covering every way a line can be read or rejected.
    rows = ["9007199254740993\tZürich", '2\t"Quoted"', "4\ta\tb", "+7\tplus", "-3\tminus",
            "8\t\tlater", "3\t", "5", "x\tbad", "", " 6\tpadded", "99999999999999999999\thuge", "1\t  spaced  "]
    got = {r["line"]: (r["id"], r["title"], r["reason"])
           for r in dumps.classify_article_lines(lines(spark, rows)).collect()}
    assert got["9007199254740993\tZürich"] == (9007199254740993, "Zürich", None)
    assert got['2\t"Quoted"'] == (2, '"Quoted"', None)
    assert got["4\ta\tb"] == (4, "a", None)
    assert got["+7\tplus"] == (7, "plus", None)
    assert got["-3\tminus"] == (-3, "minus", None)
    assert got["8\t\tlater"] == (8, "", None)
    assert got["1\t  spaced  "] == (1, "  spaced  ", None)
    assert got["3\t"][2] == "no_title"
    assert got["5"][2] == "no_title"
    assert got["x\tbad"][2] == "bad_id"
    assert got[""][2] == "blank"
    assert got[" 6\tpadded"][2] == "bad_id"
    assert got["99999999999999999999\thuge"][2] == "bad_id"


def test_link_lines_reasons(spark):
    rows = ["1\t2", "1\t2\textra", "", "a\t2", "1", "1\t", "1\tx", "1\t 2", "-1\t+2"]
    got = {r["line"]: (r["src"], r["dst"], r["reason"])
           for r in dumps.classify_link_lines(lines(spark, rows)).collect()}
    assert got["1\t2"] == (1, 2, None)
    assert got["1\t2\textra"] == (1, 2, None)
    assert got["-1\t+2"] == (-1, 2, None)
    assert got[""][2] == "blank"
    assert got["a\t2"][2] == "bad_src"
    assert got["1"][2] == "no_dst"
    assert got["1\t"][2] == "no_dst"
    assert got["1\tx"][2] == "bad_dst"
    assert got["1\t 2"][2] == "bad_dst"


def test_good_plus_bad_equals_lines(spark, data_dir):
    raw = dumps.read_line_table(spark, f"{data_dir}/odd/article_lines.parquet")
    good = dumps.parse_articles(raw).count()
    bad = dumps.article_errors(raw).count()
    assert good + bad == raw.count()


def test_strict_reader(spark):
    ok = dumps.parse_articles_strict(lines(spark, ["1\ta", "2\tb", "2\tb"]))
    assert sorted(tuple(r) for r in ok.collect()) == [(1, "a"), (2, "b"), (2, "b")]
    bad = dumps.parse_articles_strict(lines(spark, ["1\ta", "x\tb"]))
    with pytest.raises(PySparkException, match="bad_id"):
        bad.collect()
    links = dumps.parse_links_strict(lines(spark, ["1\t2", "3\t4"]))
    assert sorted(tuple(r) for r in links.collect()) == [(1, 2), (3, 4)]
    for table in (bad, dumps.parse_links_strict(lines(spark, ["1\t2", "3"]))):
        for read in (table.count, table.select(table.columns[1]).collect):
            with pytest.raises(PySparkException, match="unreadable"):
                read()


def test_load_dumps_writes_tables_and_quarantine(spark, scratch):
    a = lines(spark, ["1\ta", "bad", "2\tb"])
    lk = lines(spark, ["1\t2", "", "2\t1", "2\tq"])
    paths = dumps.load_dumps(a, lk, scratch)
    assert spark.read.parquet(paths.articles).count() == 2
    assert spark.read.parquet(paths.links).count() == 2
    q = {(r["table"], r["reason"]) for r in spark.read.parquet(paths.quarantine).collect()}
    assert q == {("article_lines", "bad_id"), ("link_lines", "blank"), ("link_lines", "bad_dst")}


def test_read_text_dump(spark, scratch):
    path = f"{scratch}/dump.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("1\tStart_Page\n2\tOther\n")
    got = dumps.parse_articles(dumps.read_lines(spark, path)).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "Start_Page"), (2, "Other")]
    assert dumps.parse_articles(dumps.read_lines(spark, path)).where(F.col("id") > 5).count() == 0


def test_jobs_read_raw_text_dumps(spark, scratch):
    from edgetables.plans.jobs import run_job
    with open(f"{scratch}/articles.txt", "w", encoding="utf-8") as f:
        f.write("1\tStart_Page\n2\tSecond\n3\tThird\nbroken line\n")
    with open(f"{scratch}/links.txt", "w", encoding="utf-8") as f:
        f.write("2\t1\n3\t1\n1\t2\n\n")
    top = run_job(spark, "top_pages", None, article_dump=f"{scratch}/articles.txt",
                  link_dump=f"{scratch}/links.txt").orderBy("rank_no").collect()
    r = {1: 1.0, 2: 1.0, 3: 1.0}
    for _ in range(10):
        r = {1: 0.15 + 0.85 * (r[2] + r[3]), 2: 0.15 + 0.85 * r[1], 3: 0.15}
    scaled = {k: v * 3 / sum(r.values()) for k, v in r.items()}
    assert [x["id"] for x in top] == sorted(scaled, key=lambda k: -scaled[k])
    assert all(abs(x["pagerank"] - scaled[x["id"]]) < 1e-12 for x in top)
    assert {x["id"]: x["title"] for x in top} == {1: "Start_Page", 2: "Second", 3: "Third"}


def test_read_vertices_and_edges_from_text(spark, scratch):
    # Made-up dump files with one unreadable line each.
    with open(f"{scratch}/v.txt", "w", encoding="utf-8") as f:
        f.write("1\tOne\nx\tbad\n")
    with open(f"{scratch}/e.txt", "w", encoding="utf-8") as f:
        f.write("1\t2\n1\n")
    assert [tuple(r) for r in dumps.read_vertices(spark, f"{scratch}/v.txt").collect()] == [(1, "One")]
    assert [tuple(r) for r in dumps.read_edges(spark, f"{scratch}/e.txt").collect()] == [(1, 2)]
