"""Remove boilerplate lines: those on many otherwise different pages of a site.

For each host, the pages that contain a line are divided by all its pages. Exact
copies of a page count as one, and so do near copies, which keep their lines
however often they were made. Pages are told apart by what is left of them without the
lines that many of the host's pages share, whole or nearly: of a near copy nothing
is left, while a page under a long header still has its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doughcast.llm.columns import unused
from doughcast.session import materialize

# The share of a host's pages from which a line is boilerplate, and the fewest pages it must be on.
# A site in several languages has a header for each; one that only some pages of one language
# carry is on about 2 % of all pages, and on fewer where the language is rare.
BOILERPLATE_RATIO = 0.005
LEAST_PAGES = 5
# Lines of fewer words are also repeated by chance, so they need a larger share.
BRIEF_WORDS, BRIEF_RATIO = 6, 0.01
# The least share of a line's pages that must differ in what is left of them.
DIFFERENT_SHARE = 1 / 3
# Near copies may be up to half of a host's pages without hiding a line from the closer look.
SHARED_PART = 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _mark(host: Column, line: Column) -> Column:
    return F.xxhash64(host, F.trim(line))


def _ratio() -> Column:
    return F.when(F.col("brief"), BRIEF_RATIO).otherwise(BOILERPLATE_RATIO)


def _page_lines(docs: DataFrame, host: str, text: str) -> DataFrame:
    """One row for each distinct page and line that isn't blank, as hashes that differ between hosts.

    ``low`` and ``next`` are the lowest hashes of the line's word pairs. An edited line
    nearly always keeps one of them.
    """
    site = F.col(host)
    lines = docs.where(F.col(text).isNotNull()).select(
        site.alias("host"), F.xxhash64(host, text).alias("page"), F.explode(_lines(F.col(text))).alias("line")
    )
    words = F.split(F.trim("line"), r"\s+")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64("host", a, b))
    lines = lines.where(F.trim("line") != "").withColumn("words", words)
    lines = lines.withColumn("pairs", F.slice(F.sort_array(pairs), 1, 2)).select(
        F.xxhash64("host").alias("site"),
        "page",
        _mark(F.col("host"), F.col("line")).alias("line"),
        F.col("pairs")[0].alias("low"),
        F.get("pairs", F.lit(1)).alias("next"),
        (F.size("words") < BRIEF_WORDS).alias("brief"),
    )
    return lines.groupBy("site", "page", "line").agg(*(F.first(c).alias(c) for c in ("low", "next", "brief")))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Return (site, lines): the hashes of each host and of its boilerplate lines. Blank lines never count."""
    spark = docs.sparkSession
    lines = materialize(spark, _page_lines(docs, host, text), "page_lines")
    pages = lines.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    shared = lines.groupBy("site", "line").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("low", "next", "brief")))
    shared = shared.where(F.col("n") >= LEAST_PAGES).join(pages, "site").where(F.col("n") >= SHARED_PART * _ratio() * F.col("pages"))
    shared = materialize(spark, shared.select("line", "low", "next", "brief"), "shared_lines")

    marks = shared.select(F.explode(F.array("low", "next")).alias("mark")).where("mark is not null").distinct()
    seen = lines.join(shared.select("line", F.col("line").alias("common")), "line", "left")
    for c in ("low", "next"):
        seen = seen.join(marks.select(F.col("mark").alias(c), F.col("mark").alias(f"known_{c}")), c, "left")
    own = F.coalesce("common", "known_low", "known_next").isNull()
    sketch = [end(F.when(own, F.col(c))) for c in ("low", "next") for end in (F.min, F.max)]
    rest = seen.groupBy("site", "page").agg(F.xxhash64(*sketch).alias("rest"), F.collect_list("common").alias("lines"))
    # The null line counts the host's pages.
    listed = rest.select("site", "rest", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line"))
    alike = listed.groupBy("site", "line", "rest").agg(F.count("*").alias("n"))
    counts = alike.groupBy("site", "line").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    counts = materialize(spark, counts, "line_counts")
    totals = counts.where("line is null").select("site", F.col("different").alias("pages"))
    found = counts.join(shared.select("line", "brief"), "line").join(totals, "site")
    least = F.greatest(F.lit(LEAST_PAGES), DIFFERENT_SHARE * F.col("n"), _ratio() * F.col("pages"))
    found = found.where(F.col("different") >= least).groupBy("site").agg(F.collect_set("line").alias("lines"))
    # As a written table its size is known, so a small one goes to the texts, not the texts to it.
    return materialize(spark, found, "boilerplate")


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", counted: bool = False) -> DataFrame:
    """``docs`` without the boilerplate lines of their hosts; other lines, their order and all columns stay.

    With ``counted``, n_lines and n_dropped are added, in place of columns of
    those names. A null text stays null (and has no lines); rows without a host form a
    host of their own; repeated rows are treated alike.
    """
    found = boilerplate_lines(docs, host, text)
    site, marks, lines = (unused(docs, name) for name in ("site", "marks", "lines"))
    found = found.select(F.col("site").alias(site), F.col("lines").alias(marks))
    joined = docs.join(found, F.xxhash64(docs[host]) == found[site], "left").withColumn(lines, _lines(docs[text]))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(marks, _mark(docs[host], x)), F.lit(False)))
    joined = joined.withColumn(marks, kept)
    result = [F.array_join(marks, "\n").alias(c) if c.lower() == text.lower() else F.col(f"`{c}`") for c in docs.columns]
    if counted:
        result = [c for c, name in zip(result, docs.columns) if name.lower() not in ("n_lines", "n_dropped")]
        sizes = [F.when(F.col(c).isNull(), 0).otherwise(F.size(c)) for c in (lines, marks)]
        result += [sizes[0].alias("n_lines"), (sizes[0] - sizes[1]).alias("n_dropped")]
    return joined.select(*result)
