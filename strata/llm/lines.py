"""Removal of lines that a site repeats on many of its pages, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settle, small_side

RATIO = 0.05
LEAST_PAGES = 5


def drop_site_boilerplate(pages: DataFrame, site: str = "source", ratio: float = RATIO,
                          least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop from ``text`` each line found on more than ``ratio`` of its site's pages.

    Returns the rows and columns of ``pages`` with the cleaned text and ``dropped_lines``, the number of lines
    dropped. The page with the site's smallest doc_id among those that have the line keeps it, so nothing a site
    says is lost. A line on fewer than ``least_pages`` pages always stays, and so do blank lines. A page counts
    once for a line it repeats. Pages with a null site form one site; a null text stays null.

    A site can have at most (lines per page / ratio) such lines, whatever its size. They are gathered per site
    and looked up where the page is, so page texts are never shuffled unless there are very many sites.
    """
    lines = F.split("text", "\n")
    full = F.filter(lines, lambda line: F.trim(line) != "")
    seen = pages.select(F.col(site).alias("site"), F.col("doc_id").alias("page"),
                        F.explode(F.array_distinct(F.transform(full, lambda line: F.xxhash64(line)))).alias("line"))
    frequent = (seen.groupBy("site", "line").agg(F.count("*").alias("n"), F.min("page").alias("keeper"))
                .where(F.col("n") >= least_pages))
    totals = pages.groupBy(F.col(site).alias("of")).agg(F.count("*").alias("pages"))
    repeated = (frequent.join(totals, F.col("site").eqNullSafe(F.col("of")))
                .where(F.col("n") > ratio * F.col("pages"))
                .groupBy(F.col("site").alias("_site"))
                .agg(F.collect_list(F.struct("line", "keeper")).alias("_repeated")))
    repeated = small_side(settle(repeated, "site-lines"), max_rows=10_000)

    def dropped(line: Column) -> Column:
        return F.array_contains("_banned", F.xxhash64(line)) & (F.trim(line) != "")

    banned = F.transform(F.filter("_repeated", lambda x: ~x.keeper.eqNullSafe(F.col("doc_id"))), lambda x: x.line)
    kept = F.filter(lines, lambda line: ~dropped(line))
    touched = F.size("_banned") > 0
    joined = pages.join(repeated, F.col(site).eqNullSafe(F.col("_site")), "left").withColumn("_banned", banned)
    result = joined.withColumn("_kept", F.when(touched, kept))
    return result.select(
        *[F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text")
          if c == "text" else F.col(c) for c in pages.columns if c != "dropped_lines"],
        F.when(F.col("_kept").isNull(), 0).otherwise(F.size(lines) - F.size("_kept")).alias("dropped_lines"))
