"""Readers for the article and link dumps.

Both dumps are headerless, tab-separated text: ``id<TAB>title`` per article
and ``src<TAB>dst`` per link.  Only fields 0 and 1 matter and later fields are
ignored.  An id is an optional sign and decimal digits within signed 64 bits;
anything else (padding, an empty field, a number too large) makes the line
unreadable.

The readers take a DataFrame with one string column ``line`` so that the same
code serves raw text files (:func:`read_lines`), Parquet copies of a dump, and
streaming micro-batches.  Parsing is plain column expressions: field extraction
and casts run inside generated code, with no Python per line and no array
built per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetables.functions.ids import parse_id

TAB = "\t"
ARTICLE_REASONS = ("blank", "bad_id", "no_title")
LINK_REASONS = ("blank", "bad_src", "no_dst", "bad_dst")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text dump (files or a folder) as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``id, title`` vertices from a tab-separated text dump (bad lines skipped)."""
    return parse_articles(read_lines(spark, path))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``src, dst`` edges from a tab-separated text dump (bad lines skipped)."""
    return parse_links(read_lines(spark, path))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a dump stored as a Parquet table with a ``line`` column."""
    return spark.read.parquet(path).select("line")


def _after_first_tab(line: Column) -> Column:
    """Everything after the first tab, or NULL when the line has none."""
    pos = F.instr(line, TAB)
    return F.when(pos > 0, line.substr(pos + 1, F.length(line)))


def _article_columns(line: Column) -> tuple[Column, Column, Column]:
    # Field 0 is the text before the first tab; the title is field 1, and it
    # exists when anything after the first tab is not a tab.  No array is
    # built per line and everything stays in generated code.
    article_id = parse_id(F.substring_index(line, TAB, 1))
    rest = _after_first_tab(line)
    has_title = F.coalesce(rest.rlike("[^\t]"), F.lit(False))
    reason = (F.when(line == "", F.lit("blank"))
              .when(article_id.isNull(), F.lit("bad_id"))
              .when(~has_title, F.lit("no_title")))
    return article_id, F.substring_index(rest, TAB, 1), reason


def _link_columns(line: Column) -> tuple[Column, Column, Column]:
    src = parse_id(F.substring_index(line, TAB, 1))
    dst_text = F.substring_index(_after_first_tab(line), TAB, 1)
    dst = parse_id(dst_text)
    reason = (F.when(line == "", F.lit("blank"))
              .when(src.isNull(), F.lit("bad_src"))
              .when(dst_text.isNull() | (dst_text == ""), F.lit("no_dst"))
              .when(dst.isNull(), F.lit("bad_dst")))
    return src, dst, reason


def classify_article_lines(lines: DataFrame) -> DataFrame:
    """Every article line with its parsed ``id``, ``title`` and ``reason``.

    ``reason`` is NULL for a good line, else ``blank``, ``bad_id`` or
    ``no_title`` (the first test the line fails).
    """
    article_id, title, reason = _article_columns(F.col("line"))
    return lines.select("line", article_id.alias("id"), title.alias("title"), reason.alias("reason"))


def classify_link_lines(lines: DataFrame) -> DataFrame:
    """Every link line with its parsed ``src``, ``dst`` and ``reason``.

    ``reason`` is NULL for a good line, else ``blank``, ``bad_src``,
    ``no_dst`` or ``bad_dst``.
    """
    src, dst, reason = _link_columns(F.col("line"))
    return lines.select("line", src.alias("src"), dst.alias("dst"), reason.alias("reason"))


def parse_articles(lines: DataFrame) -> DataFrame:
    """Typed articles ``id, title``: one row per good line, repeats kept."""
    line = F.col("line")
    rest = _after_first_tab(line)
    article_id = parse_id(F.substring_index(line, TAB, 1))
    # A line is good exactly when its id parses and something after the first tab is not a tab.
    return (lines.select(article_id.alias("id"), F.substring_index(rest, TAB, 1).alias("title"),
                         rest.rlike("[^\t]").alias("_has_title"))
            .where(F.col("id").isNotNull() & F.col("_has_title"))
            .select("id", "title"))


def parse_links(lines: DataFrame) -> DataFrame:
    """Typed links ``src, dst``: one row per good line, repeats kept."""
    line = F.col("line")
    src = parse_id(F.substring_index(line, TAB, 1))
    dst = parse_id(F.substring_index(_after_first_tab(line), TAB, 1))
    # A line is good exactly when both ids parse (blank and one-field lines have no dst).
    return lines.select(src.alias("src"), dst.alias("dst")).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def article_errors(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``line, reason`` for every unreadable article line."""
    return classify_article_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")


def link_errors(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``line, reason`` for every unreadable link line."""
    return classify_link_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")


def _fail_on_bad_lines(classified: DataFrame, kind: str) -> DataFrame:
    """Keep all lines, or fail the read with the first unreadable one.

    The check is a filter, so it runs whichever columns are read later, and a
    plain count fails too.
    """
    error = F.raise_error(F.concat(F.lit(f"unreadable {kind} line ("), "reason", F.lit("): "), F.to_json(F.array("line"))))
    return classified.where(F.when(F.col("reason").isNull(), True).otherwise(error.cast("boolean")))


def parse_articles_strict(lines: DataFrame) -> DataFrame:
    """Typed articles ``id, title``; the whole read fails on an unreadable line, which the error names."""
    return _fail_on_bad_lines(classify_article_lines(lines), "article").select("id", "title")


def parse_links_strict(lines: DataFrame) -> DataFrame:
    """Typed links ``src, dst``; the whole read fails on an unreadable line, which the error names."""
    return _fail_on_bad_lines(classify_link_lines(lines), "link").select("src", "dst")


@dataclass(frozen=True)
class DumpLoad:
    """Paths written by :func:`load_dumps`."""

    articles: str
    links: str
    quarantine: str


def load_dumps(article_lines: DataFrame, link_lines: DataFrame, out: str) -> DumpLoad:
    """Load both dumps into typed tables, keeping bad lines aside with a reason.

    Writes ``articles`` (id, title), ``links`` (src, dst) and ``quarantine``
    (table, line, reason) under ``out``.  Each dump is classified once and
    cached so both the typed table and its quarantine come from a single
    scan.  Afterwards the written row counts are checked against the lines
    read; a mismatch fails the load.
    """
    paths = DumpLoad(f"{out}/articles", f"{out}/links", f"{out}/quarantine")
    spark = article_lines.sparkSession
    counts = {}
    for table, lines, classify, cols in (
            ("article_lines", article_lines, classify_article_lines, ["id", "title"]),
            ("link_lines", link_lines, classify_link_lines, ["src", "dst"])):
        classified = classify(lines).persist()
        try:
            good_path = paths.articles if table == "article_lines" else paths.links
            classified.where(F.col("reason").isNull()).select(*cols).write.mode("errorifexists").parquet(good_path)
            (classified.where(F.col("reason").isNotNull())
             .select(F.lit(table).alias("table"), "line", "reason")
             .write.mode("append" if table == "link_lines" else "errorifexists").parquet(paths.quarantine))
            counts[table] = (good_path, classified.count())
        finally:
            classified.unpersist()
    quarantined = (spark.read.parquet(paths.quarantine).groupBy("table").count()
                   .collect())
    bad = {r["table"]: r["count"] for r in quarantined}
    for table, (good_path, n_lines) in counts.items():
        n_good = spark.read.parquet(good_path).count()
        if n_good + bad.get(table, 0) != n_lines:
            raise RuntimeError(f"{table}: {n_good} typed rows plus {bad.get(table, 0)} "
                               f"quarantined lines differ from {n_lines} lines read")
    return paths
