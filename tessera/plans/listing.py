"""Road archive manifest from saved HTML index pages.

A page is split into numbered lines (true positions within the page, not
ids that depend on partitioning). The listing table opens at the first line
equal to ``<table>`` once leading and trailing spaces are removed (tabs
kept) and closes at the first later ``</table>``; lines strictly between
are the listing. A line's link is the text after its last ``href="`` up to
the next ``">``, so only the last link on a line counts. The manifest keeps
listing lines whose link starts with the state's prefix.

Markers are found with two small aggregations per page instead of
collecting row numbers to the driver, so every page is handled in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_layer

STATE_PREFIX = "tl_rd22_36"
DEFAULT_DEST = "/data/road/shapefile"
LINE_BREAK = r"\r\n|\n|\r"


def split_lines(pages: DataFrame, text: str = "html", key: str = "page_id") -> DataFrame:
    """One row per line: ``key, line_no, line`` (numbered from 0).

    A final empty piece after a trailing line end is not a line, so one
    trailing line end is removed before splitting. (Filtering the last
    piece after the explode instead would make the optimizer re-split the
    whole page for every line.)
    """
    body = F.regexp_replace(F.col(text), r"(\r\n|\n|\r)\z", "")
    parts = F.split(body, LINE_BREAK, -1)
    d = pages.select(key, F.posexplode(parts).alias("line_no", "line"))
    return d.select(key, F.col("line_no").cast("int").alias("line_no"), "line")


def listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every saved page with its position in the page."""
    return split_lines(read_layer(spark, data_dir, "listing_pages", ["page_id", "html"]))


def _marker(line: Column, text: str) -> Column:
    return F.trim(line) == F.lit(text)


def table_bounds(lines: DataFrame, key: str = "page_id") -> DataFrame:
    """Per page: line of the first ``<table>`` and of the first later
    ``</table>`` (null when missing)."""
    opens = lines.groupBy(key).agg(
        F.min(F.when(_marker(F.col("line"), "<table>"), F.col("line_no"))).alias("open_line"))
    closes = (lines.join(opens, key)
              .where(_marker(F.col("line"), "</table>") & (F.col("line_no") > F.col("open_line")))
              .groupBy(key).agg(F.min("line_no").alias("close_line")))
    return opens.join(closes, key, "left")


def listing_table_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: first table's open and close lines and inner line count."""
    pages = read_layer(spark, data_dir, "listing_pages", ["page_id", "html"])
    b = table_bounds(split_lines(pages))
    inner = F.when(F.col("close_line").isNotNull(), F.col("close_line") - F.col("open_line") - 1).otherwise(0)
    return (pages.select("page_id").join(b, "page_id", "left")
            .select("page_id", "open_line", "close_line", F.coalesce(inner, F.lit(0)).cast("int").alias("inner_lines")))


def extract_href(line) -> Column:
    """Text after the last ``href="`` (whole line if none), cut at ``">``."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring_index(F.substring_index(line, 'href="', -1), '">', 1)


def listing_rows(pages: DataFrame) -> DataFrame:
    """Lines strictly inside each page's first table, with their link."""
    lines = split_lines(pages)
    b = table_bounds(lines).where(F.col("close_line").isNotNull())
    inside = (lines.join(b, "page_id")
              .where((F.col("line_no") > F.col("open_line")) & (F.col("line_no") < F.col("close_line"))))
    return inside.select("page_id", F.col("line_no").alias("row_num"), extract_href("line").alias("href"))


def listing_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line inside the first listing table with its link target."""
    return listing_rows(read_layer(spark, data_dir, "listing_pages", ["page_id", "html"]))


def manifest(pages: DataFrame, prefix: str = STATE_PREFIX) -> DataFrame:
    return listing_rows(pages).where(F.col("href").startswith(prefix))


def listing_to_manifest(spark: SparkSession, data_dir: str, prefix: str = STATE_PREFIX) -> DataFrame:
    """Listing lines whose link starts with the state prefix (all pages,
    whatever their HTTP status)."""
    return manifest(read_layer(spark, data_dir, "listing_pages", ["page_id", "html"]), prefix)


def manifest_count(spark: SparkSession, data_dir: str, prefix: str = STATE_PREFIX) -> DataFrame:
    """Selected archives per page, including pages with none."""
    pages = read_layer(spark, data_dir, "listing_pages", ["page_id", "status", "html"])
    m = manifest(pages.select("page_id", "html"), prefix)
    counts = m.groupBy("page_id").agg(F.count(F.lit(1)).alias("files"), F.countDistinct("href").alias("distinct_files"))
    return (pages.select("page_id", "status").join(counts, "page_id", "left")
            .select("page_id", "status", F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("distinct_files", F.lit(0)).alias("distinct_files")))


def file_stem(path) -> Column:
    """File name without directory and without its final extension."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.substring_index(c, "/", -1), r"\.[^.]*$", "")


def manifest_download_targets(spark: SparkSession, data_dir: str, dest: str = DEFAULT_DEST,
                              prefix: str = STATE_PREFIX) -> DataFrame:
    """One download target per distinct archive: URL (from the first page
    listing it), stem and destination path."""
    pages = read_layer(spark, data_dir, "listing_pages", ["page_id", "url", "html"])
    m = manifest(pages.select("page_id", "html"), prefix)
    first = m.groupBy("href").agg(F.min("page_id").alias("source_page"))
    urls = pages.select(F.col("page_id").alias("source_page"), F.col("url").alias("_base"))
    return (first.join(urls, "source_page")
            .select("href", "source_page", F.concat("_base", "href").alias("url"),
                    file_stem("href").alias("stem"),
                    F.concat(F.lit(dest.rstrip("/") + "/"), F.col("href")).alias("path")))


def unloaded_road_archives(spark: SparkSession, data_dir: str, prefix: str = STATE_PREFIX) -> DataFrame:
    """Manifest archives with no loaded road segment yet, so a rerun
    fetches only those."""
    m = listing_to_manifest(spark, data_dir, prefix)
    loaded = read_layer(spark, data_dir, "road_segments", ["source_file"]).select(F.col("source_file").alias("href"))
    per = m.groupBy("href").agg(F.countDistinct("page_id").alias("pages"))
    return per.join(loaded, "href", "left_anti")


# Reference SQL (DuckDB dialect) for the per-page marker positions; the
# tests compare the Spark job with it.
LISTING_TABLE_BOUNDS_SQL = r"""
WITH lines AS (
  SELECT page_id, CAST(i - 1 AS INTEGER) AS line_no, parts[i] AS line
  FROM (SELECT page_id, string_split_regex(regexp_replace(html, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS parts
        FROM listing_pages) p,
       range(1, len(parts) + 1) r(i)
),
opens AS (
  SELECT page_id, min(CASE WHEN trim(line, ' ') = '<table>' THEN line_no END) AS open_line
  FROM lines GROUP BY page_id
),
closes AS (
  SELECT l.page_id, min(l.line_no) AS close_line
  FROM lines l JOIN opens o USING (page_id)
  WHERE trim(l.line, ' ') = '</table>' AND l.line_no > o.open_line GROUP BY l.page_id
)
SELECT p.page_id, o.open_line, c.close_line,
       CAST(coalesce(c.close_line - o.open_line - 1, 0) AS INTEGER) AS inner_lines
FROM listing_pages p LEFT JOIN opens o USING (page_id) LEFT JOIN closes c USING (page_id)
"""


def fetch_road_archives(spark: SparkSession, data_dir: str, dest: str | None = None,
                        timeout: float = 30.0) -> DataFrame:
    """Download every manifest archive not yet stored under ``dest``
    (default: a ``road_archives`` folder under the checkpoint folder),
    writing under a temporary name and renaming on success; one status row
    per URL."""
    from ..session import checkpoint_root
    from ..sources.files import fetch_missing

    dest = dest or f"{checkpoint_root(spark)}/road_archives"
    targets = manifest_download_targets(spark, data_dir, dest=dest.replace("file:", ""))
    return fetch_missing(spark, targets.select("url", "path"), timeout)


def road_file_inventory(spark: SparkSession, data_dir: str, glob: str = "*.parquet") -> DataFrame:
    """Inventory of the layer files in ``data_dir``: path, size, modified."""
    from ..sources.files import file_inventory
    return file_inventory(spark, data_dir, glob)
