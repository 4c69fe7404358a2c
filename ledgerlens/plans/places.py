"""Storage plan of retail branches: where a product sits, plan and placement state, counts per branch."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import ledger
from ledgerlens.sources.tables import read_table

FIND_LIMIT_MAX = 15


def branch_names(codes: DataFrame) -> DataFrame:
    """Series letters -> branch name (any financial year's code)."""
    return (codes.select(F.upper(F.regexp_extract("code", r"([A-Za-z]+)$", 1)).alias("letters"), "branch")
            .groupBy("letters").agg(F.min("branch").alias("branch")))


def find_product(spark: SparkSession, data_dir: str, term: str = "tab", branch: str | None = None,
                 limit: int = 8) -> DataFrame:
    """Where a product sits in each branch's plan: exact, then prefix, then contains matches, placed first."""
    limit = max(1, min(FIND_LIMIT_MAX, int(limit)))
    q = term.strip().upper()
    items = read_table(spark, data_dir, "rack_items")
    names = branch_names(read_table(spark, data_dir, "branch_codes"))
    key = F.upper(F.trim("product"))
    rank = F.when(key == q, 0).when(key.startswith(q), 1).when(key.contains(q), 2)
    m = (items.withColumn("_rank", rank).where(F.col("_rank").isNotNull())
         .join(names, F.upper("branch_code") == F.col("letters"), "left"))
    if branch:
        b = branch.strip().lower()
        m = m.where(F.lower(F.coalesce("branch", F.lit(""))).contains(b) | F.lower("branch_code").contains(b))
    w = Window.partitionBy("branch_code").orderBy("_rank", F.desc("placed"), "product", "place")
    return (m.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= limit)
            .select("branch_code", "branch", "pos", "product", "place", "kind", "placed", "moved", "mark"))


def place_contents(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """What belongs in each bin, rack and parking place of every branch, as a sheet to fill or check the place.

    ``place`` is compared by its letters and digits only. A branch without a place of that name gives the places that
    end with it, if it has four characters or more ('B3' alone would fit too many).
    """
    letters = F.upper(F.regexp_replace("code", "^[0-9]+", "")).alias("letters")
    names = read_table(spark, data_dir, "branch_codes").groupBy(letters).agg(
        F.max_by("branch", F.struct("code", "branch")).alias("branch"))
    product = F.upper(F.trim("product"))
    sheets = read_table(spark, data_dir, "rack_items").distinct().groupBy("branch_code", "place", "kind").agg(
        F.countDistinct(product).alias("products"), F.countDistinct(F.when(F.col("placed"), product)).alias("placed"),
        F.sum("avg_month").alias("monthly_packs"),
        F.sort_array(F.collect_list(F.struct("product", "pack", "avg_month", "mark", "moved", "placed"))).alias("items"))
    if place is not None:
        said = re.sub("[^A-Z0-9]", "", place.upper())
        name = F.regexp_replace(F.upper("place"), "[^A-Z0-9]", "")
        known = F.max(name == said).over(Window.partitionBy("branch_code"))
        ending = name.endswith(said) if len(said) >= 4 else F.lit(False)
        sheets = sheets.withColumn("known", known).where((name == said) | (~F.col("known") & ending))
    return sheets.join(names, F.upper("branch_code") == F.col("letters"), "left").select(
        "branch_code", "place", "kind", "branch", "products", "placed", "monthly_packs", "items")


def place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: bins per section, racks, parking places, products planned and placed; plus 'ALL' rows."""
    items = read_table(spark, data_dir, "rack_items")
    key = F.upper(F.trim("product"))
    totals = items.groupBy("branch_code").agg(
        F.countDistinct(F.when(F.col("kind") == "bin", F.col("place"))).alias("bins"),
        F.countDistinct(F.when(F.col("kind") == "rack", F.col("place"))).alias("racks"),
        F.countDistinct(F.when(F.col("kind") == "park", F.col("place"))).alias("parking"),
        F.countDistinct(key).alias("products"),
        F.countDistinct(F.when(F.col("placed"), key)).alias("placed")).withColumn("section", F.lit(None).cast("string"))
    sections = (items.where(F.col("kind") == "bin")
                .groupBy("branch_code", F.substring_index("place", "-", 1).alias("section"))
                .agg(F.countDistinct("place").alias("bins")))
    for c in ("racks", "parking", "products", "placed"):
        sections = sections.withColumn(c, F.lit(None).cast("long"))
    per_branch = totals.unionByName(sections)
    everyone = (per_branch.groupBy("section").agg(*[F.sum(c).alias(c) for c in
                                                    ("bins", "racks", "parking", "products", "placed")])
                .withColumn("branch_code", F.lit("ALL")))
    cols = ["branch_code", "section", "bins", "racks", "parking", "products", "placed"]
    return per_branch.select(*cols).unionByName(everyone.select(*cols))


def place_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and placement state of every product sold at a retail branch: placed, planned (not yet
    placed), moved, parked, duplicate entry, recorded in another branch's plan only, or not in the plan."""
    items = read_table(spark, data_dir, "rack_items").withColumn("key", F.upper(F.trim("product")))
    codes = read_table(spark, data_dir, "branch_codes")
    names = branch_names(codes)
    per = items.groupBy("branch_code", "key").agg(
        F.max(F.col("kind") == "park").alias("parked"), F.max(F.col("mark") == "DUP").alias("dup"),
        F.max("moved").alias("moved"), F.max("placed").alias("placed"),
        F.array_join(F.sort_array(F.collect_set("place")), ", ").alias("places"))
    sold = (ledger(spark, data_dir).sales.where(F.col("channel") == "Retail")
            .select(F.upper(F.regexp_extract("branch_code", r"([A-Za-z]+)$", 1)).alias("branch_code"),
                    F.upper(F.trim("product")).alias("key")).distinct())
    elsewhere = items.select(F.col("branch_code").alias("_other"), "key").distinct()
    j = sold.join(per, ["branch_code", "key"], "full")
    other = (j.where(F.col("places").isNull()).join(elsewhere, "key", "left")
             .where(F.col("_other").isNull() | (F.col("_other") != F.col("branch_code")))
             .groupBy("branch_code", "key").agg(F.array_join(F.sort_array(F.collect_set("_other")), ", ")
                                                .alias("other_branches")))
    j = j.join(other, ["branch_code", "key"], "left")
    state = (F.when(F.col("places").isNull() & (F.coalesce("other_branches", F.lit("")) != ""), "recorded elsewhere")
             .when(F.col("places").isNull(), "not in plan")
             .when(F.col("dup"), "duplicate").when(F.col("parked"), "parked")
             .when(F.col("moved"), "moved").when(F.col("placed"), "placed").otherwise("planned"))
    return (j.join(names, F.col("branch_code") == F.col("letters"), "left")
            .select("branch_code", "branch", F.col("key").alias("product"), state.alias("state"), "places",
                    "other_branches"))


# DuckDB SQL of place_counts.
PLACE_COUNTS_SQL = """
WITH t AS (SELECT branch_code, NULL::VARCHAR AS section,
                  count(DISTINCT place) FILTER (WHERE kind = 'bin') AS bins,
                  count(DISTINCT place) FILTER (WHERE kind = 'rack') AS racks,
                  count(DISTINCT place) FILTER (WHERE kind = 'park') AS parking,
                  count(DISTINCT upper(trim(product))) AS products,
                  count(DISTINCT upper(trim(product))) FILTER (WHERE placed) AS placed
           FROM rack_items GROUP BY branch_code),
s AS (SELECT branch_code, split_part(place, '-', 1) AS section, count(DISTINCT place) AS bins,
             NULL::BIGINT AS racks, NULL::BIGINT AS parking, NULL::BIGINT AS products, NULL::BIGINT AS placed
      FROM rack_items WHERE kind = 'bin' GROUP BY ALL),
b AS (SELECT * FROM t UNION ALL SELECT * FROM s)
SELECT * FROM b
UNION ALL
SELECT 'ALL', section, sum(bins), sum(racks), sum(parking), sum(products), sum(placed) FROM b GROUP BY section
"""

# DuckDB SQL of find_product (term 'tab', limit 8).
FIND_PRODUCT_SQL = """
WITH n AS (SELECT upper(regexp_extract(code, '([A-Za-z]+)$', 1)) AS letters, min(branch) AS branch FROM branch_codes
           GROUP BY 1),
m AS (SELECT r.*, CASE WHEN upper(trim(product)) = 'TAB' THEN 0 WHEN starts_with(upper(trim(product)), 'TAB') THEN 1
                       WHEN contains(upper(trim(product)), 'TAB') THEN 2 END AS rk
      FROM rack_items r),
k AS (SELECT m.*, n.branch, row_number() OVER (PARTITION BY branch_code ORDER BY rk, placed DESC, product, place) AS pos
      FROM m LEFT JOIN n ON upper(m.branch_code) = n.letters WHERE rk IS NOT NULL)
SELECT branch_code, branch, pos::INT AS pos, product, place, kind, placed, moved, mark FROM k WHERE pos <= 8
"""

# DuckDB SQL of place_status.
PLACE_STATUS_SQL = """
WITH n AS (SELECT upper(regexp_extract(code, '([A-Za-z]+)$', 1)) AS letters, min(branch) AS branch FROM branch_codes
           GROUP BY 1),
it AS (SELECT *, upper(trim(product)) AS key FROM rack_items),
per AS (SELECT branch_code, key, bool_or(kind = 'park') AS parked, bool_or(mark = 'DUP') AS dup, bool_or(moved) AS moved,
               bool_or(placed) AS placed, array_to_string(list_sort(list_distinct(list(place))), ', ') AS places
        FROM it GROUP BY ALL),
sold AS (SELECT DISTINCT upper(regexp_extract(branch_code, '([A-Za-z]+)$', 1)) AS branch_code,
                upper(trim(product)) AS key FROM sales WHERE channel = 'Retail'),
j AS (SELECT coalesce(s.branch_code, p.branch_code) AS branch_code, coalesce(s.key, p.key) AS key, p.parked, p.dup,
             p.moved, p.placed, p.places
      FROM sold s FULL JOIN per p ON s.branch_code = p.branch_code AND s.key = p.key),
el AS (SELECT DISTINCT branch_code AS other, key FROM it),
oth AS (SELECT j.branch_code, j.key,
               coalesce(array_to_string(list_sort(list_distinct(list(el.other) FILTER (
                 WHERE el.other IS NOT NULL AND el.other <> j.branch_code))), ', '), '') AS other_branches
        FROM j LEFT JOIN el ON el.key = j.key WHERE j.places IS NULL GROUP BY j.branch_code, j.key)
SELECT j.branch_code, n.branch, j.key AS product,
       CASE WHEN j.places IS NULL AND coalesce(oth.other_branches, '') <> '' THEN 'recorded elsewhere'
            WHEN j.places IS NULL THEN 'not in plan' WHEN j.dup THEN 'duplicate' WHEN j.parked THEN 'parked'
            WHEN j.moved THEN 'moved' WHEN j.placed THEN 'placed' ELSE 'planned' END AS state,
       j.places, oth.other_branches
FROM j LEFT JOIN oth ON oth.branch_code = j.branch_code AND oth.key = j.key LEFT JOIN n ON n.letters = j.branch_code
"""
