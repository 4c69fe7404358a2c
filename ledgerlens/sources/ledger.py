"""The ledger view: landed register uploads -> current sale and purchase ledgers.

Rules (the meaning of the registers):
1. For each source_file only its latest landed_at upload counts.
2. Upload month = most common yyyy-MM of its dates (ties: the earlier month, null dates ignored). A row outside
   the upload month with day <= 12 takes the day/month exchanged date when that falls in the upload month.
3. Per register and upload month exactly one upload is current (active): most distinct repaired in-month days,
   then most rows, then the latest landed_at. Rows of other uploads count nowhere.
4. Sale units = qty x factor (0/null factor = 1) on series whose branch_codes.qty_unit is 'pack'.
5. Month = yyyy-MM of the repaired date. Branch from the series code of inv_no.
6. Staff key of a typed name: trimmed, spaces collapsed, matched case-insensitively with staff.name or an alias;
   otherwise the title-cased text. Blank = null.
7. Customer = digits of mobile.

Plan shape (no full-row shuffle): upload statistics are partial aggregates keyed by upload (tiny), the
manifest is computed on that tiny table, and ledger rows are the raw rows inner-joined with the active
uploads (a table of one row per register-month, which AQE broadcasts after measuring it).
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    UNRECOGNIZED_CHANNEL, branch_code, branch_label, collapse_spaces, digits_only, month_of, one_if_zero,
    python_title)
from ledgerlens.session import materialize, session_id
from ledgerlens.sources.ledger_store import stored_rows
from ledgerlens.sources.tables import read_table, table_version

SALE = "sale"
PURCHASE = "purchase"
UPLOAD_KEY = ["source_file", "landed_at"]

MANIFEST_COLUMNS = ["register", "source_file", "landed_at", "upload_month", "unique_days", "rows", "status"]


def upload_days(raw: DataFrame, date_col: str) -> DataFrame:
    """Per upload and calendar date (null for rows without a date): the number of rows.

    The only pass over the landed rows the manifest needs: every later step (modal month, repair, coverage)
    works on this table of one row per upload-day.
    """
    return raw.groupBy(*UPLOAD_KEY, F.to_date(date_col).alias("d")).agg(F.count(F.lit(1)).alias("n"))


def upload_months(days: DataFrame) -> DataFrame:
    """Per upload: rows and modal month of its dates (ties to the earlier month; null dates ignored)."""
    per_month = days.groupBy(*UPLOAD_KEY, month_of("d").alias("ym")).agg(F.sum("n").alias("n"))
    return per_month.groupBy(*UPLOAD_KEY).agg(
        F.sum("n").alias("rows"),
        F.expr("min_by(ym, named_struct('n', -n, 'ym', ym)) FILTER (WHERE ym IS NOT NULL)").alias("upload_month"))


def repaired_date(date_col: str, upload_month: str = "upload_month"):
    """Day/month exchange repair of a date against its upload month; the time of day is kept."""
    d = F.col(date_col)
    um = F.col(upload_month)
    swapped_month_text = F.format_string("%04d-%02d", F.year(d), F.dayofmonth(d))
    needs = d.isNotNull() & (month_of(d) != um) & (F.dayofmonth(d) <= 12) & (swapped_month_text == um)
    swapped_day = F.make_date(F.year(d), F.dayofmonth(d), F.month(d))
    shift = F.make_dt_interval(F.datediff(swapped_day, F.to_date(d)))
    return F.when(needs, d + shift).otherwise(d)


def upload_manifest(raw: DataFrame, date_col: str, register: str) -> DataFrame:
    """One row per upload with its fate: active, superseded, rejected or error."""
    return manifest_of_days(upload_days(raw, date_col), register)


def manifest_of_days(per_day: DataFrame, register: str) -> DataFrame:
    """The manifest from ``upload_days``. An upload whose rows were counted in parts may have a day more than once."""
    months = upload_months(per_day)
    repaired = (per_day.join(months.select(*UPLOAD_KEY, "upload_month"), UPLOAD_KEY)
                .withColumn("rday", F.to_date(repaired_date("d"))))
    days = (repaired.where(month_of("rday") == F.col("upload_month"))
            .groupBy(*UPLOAD_KEY).agg(F.countDistinct("rday").alias("unique_days")))
    m = (months.join(days, UPLOAD_KEY, "left")
         .withColumn("unique_days", F.coalesce("unique_days", F.lit(0)).cast("long"))
         .withColumn("is_latest", F.col("landed_at") == F.max("landed_at").over(Window.partitionBy("source_file"))))
    cand = m.where(F.col("is_latest") & F.col("upload_month").isNotNull())
    rank = Window.partitionBy("upload_month").orderBy(
        F.desc("unique_days"), F.desc("rows"), F.desc("landed_at"), F.desc("source_file"))
    active = (cand.withColumn("_r", F.row_number().over(rank)).where("_r = 1")
              .select("upload_month", F.col("source_file").alias("a_file"), F.col("landed_at").alias("a_at")))
    status = (F.when(F.col("upload_month").isNull(), "error")
              .when((F.col("a_file") == F.col("source_file")) & (F.col("a_at") == F.col("landed_at")), "active")
              .when(~F.col("is_latest") | (F.col("landed_at") < F.col("a_at")), "superseded")
              .otherwise("rejected"))
    return (m.join(active, "upload_month", "left")
            .select(F.lit(register).alias("register"), *UPLOAD_KEY, "upload_month", "unique_days",
                    F.col("rows").cast("long").alias("rows"), status.alias("status")))


def ledger_rows(raw: DataFrame, manifest: DataFrame, date_col: str) -> DataFrame:
    """Rows of active uploads with the repaired date (in place of ``date_col``), day and month."""
    active = manifest.where(F.col("status") == "active").select(*UPLOAD_KEY, "upload_month")
    rows = raw.join(active, UPLOAD_KEY)
    return (rows.withColumn(date_col, repaired_date(date_col))
            .withColumn("day", F.to_date(date_col))
            .withColumn("month", month_of(date_col)))


def staff_lookup(staff: DataFrame) -> DataFrame:
    """Lower-cased collapsed spelling -> canonical staff name (names win over aliases; one name per key)."""
    names = staff.select(F.lower(collapse_spaces("name")).alias("k"), F.col("name").alias("emp"),
                         F.lit(0).alias("pri"))
    aliases = (staff.select(F.explode("aliases").alias("a"), "name")
               .select(F.lower(collapse_spaces("a")).alias("k"), F.col("name").alias("emp"), F.lit(1).alias("pri")))
    return (names.unionByName(aliases).where(F.col("k").isNotNull())
            .groupBy("k").agg(F.min_by("emp", F.struct("pri", "emp")).alias("emp")))


BROADCAST_NAMES = 200_000       # about 20 MB


def staff_key_map(typed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct typed names (column ``typed``) -> staff key (column ``key``), rule 6."""
    norm = collapse_spaces("typed")
    return (typed.where(F.col("typed").isNotNull()).distinct()
            .withColumn("k", F.lower(norm))
            .join(lookup, "k", "left")
            .select("typed", F.when(F.col("k").isNotNull(), F.coalesce(F.col("emp"), python_title(norm)))
                    .alias("key")))


def with_staff_keys(df: DataFrame, lookup: DataFrame, pairs: list[tuple[str, str]],
                    names_from: DataFrame | None = None) -> DataFrame:
    """Add staff keys for typed-name columns: ``pairs`` = [(typed column, key column), ...].

    The title-casing and alias matching run once per distinct spelling (a small table built from
    ``names_from``, by default ``df`` itself; pass the raw table to keep the key map off a costly plan).
    With ``names_from`` the map is written first; if it has at most BROADCAST_NAMES rows it goes to every executor, so
    the register lines, most of which share a few names or none, are not shuffled by name.
    """
    src_df = df if names_from is None else names_from
    typed = None
    for src, _ in pairs:
        part = src_df.select(F.col(src).alias("typed"))
        typed = part if typed is None else typed.unionByName(part)
    keys = staff_key_map(typed, lookup)
    if names_from is not None:
        keys = materialize(keys, "staff-names")
        if keys.count() <= BROADCAST_NAMES:
            keys = F.broadcast(keys)
    out = df
    for src, dst in pairs:
        out = out.join(keys.select(F.col("typed").alias(f"_{dst}_t"), F.col("key").alias(dst)),
                       F.col(src) == F.col(f"_{dst}_t"), "left").drop(f"_{dst}_t")
    return out


def with_staff_key(df: DataFrame, lookup: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst`` = staff key of the typed name in ``src`` (rule 6)."""
    return with_staff_keys(df, lookup, [(src, dst)])


def sale_view(raw_rows: DataFrame, branch_codes: DataFrame, lookup: DataFrame,
              names_from: DataFrame | None = None) -> DataFrame:
    """Sale ledger rows with branch, channel, units, customer and staff keys."""
    codes = branch_codes.select(F.upper("code").alias("branch_code"), F.col("branch").alias("_b"),
                                F.col("channel").alias("_c"), "qty_unit")
    s = (raw_rows.withColumn("branch_code", branch_code("inv_no"))
         .join(codes, "branch_code", "left")
         .withColumn("branch", branch_label(F.col("branch_code"), F.col("_b")))
         .withColumn("channel", F.coalesce(F.col("_c"), F.lit(UNRECOGNIZED_CHANNEL)))
         .withColumn("units", F.when(F.col("qty_unit") == "pack", F.col("qty") * one_if_zero("factor"))
                     .otherwise(F.col("qty")))
         .withColumn("customer", digits_only("mobile"))
         .drop("_b", "_c"))
    return with_staff_keys(s, lookup, [("billed_by", "biller"), ("given_by", "fetcher")], names_from)


def purchase_view(raw_rows: DataFrame, lookup: DataFrame, names_from: DataFrame | None = None) -> DataFrame:
    """Purchase ledger rows with units per pack and the staff key of the entering person."""
    p = raw_rows.withColumn("f", one_if_zero("factor"))
    return with_staff_keys(p, lookup, [("created_by", "entered_by")], names_from)


@dataclass
class Ledger:
    """Current sale and purchase ledgers and the upload manifest of both registers."""
    sales: DataFrame
    purchases: DataFrame
    manifest: DataFrame
    data_dir: str
    written: bool = False
    _derived: dict = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.data_dir, name)

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from this ledger that several reports share (shift days, monthly staff metrics, ...).

        On a written ledger it is built once and written under the checkpoint folder; on a lazy ledger it
        stays a lazy plan."""
        if not self.written:
            return build()
        hit = self._derived.get(name)
        if hit is None:
            hit = materialize(build(), f"derived-{name}")
            self._derived[name] = hit
        return hit


def build_ledger(spark: SparkSession, data_dir: str, manifest: DataFrame | None = None) -> Ledger:
    """Lazy ledger view over the landed tables of ``data_dir``.

    ``manifest`` may be a materialised manifest of both registers (see ``ledger``); it is then reused
    instead of recomputing the upload statistics for each view.
    """
    bills = read_table(spark, data_dir, "bill_lines")
    purch = read_table(spark, data_dir, "purchase_lines")
    codes = read_table(spark, data_dir, "branch_codes")
    lookup = staff_lookup(read_table(spark, data_dir, "staff"))
    if manifest is None:
        manifest = upload_manifest(bills, "bill_date", SALE).unionByName(
            upload_manifest(purch, "inv_date", PURCHASE))
    sm = manifest.where(F.col("register") == SALE)
    pm = manifest.where(F.col("register") == PURCHASE)
    sales = sale_view(ledger_rows(bills, sm, "bill_date"), codes, lookup, names_from=bills)
    purchases = purchase_view(ledger_rows(purch, pm, "inv_date"), lookup, names_from=purch)
    return Ledger(sales=sales, purchases=purchases, manifest=manifest, data_dir=data_dir)


STORE_SETTING = "ledgerlens.ledgerStore"
RULES_VERSION = 1       # raise it when the rules for ledger rows change, so that stored ledgers are built anew


def _content(table: DataFrame) -> str:
    """A text that changes with the rows or columns of a small table."""
    total = table.agg(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).cast("string")).first()[0]
    return f"{table.schema.simpleString()} {total}"


def update_ledger(spark: SparkSession, data_dir: str, store: str, manifest: DataFrame | None = None) -> Ledger:
    """The ledger of ``data_dir`` kept under the folder ``store``: only months whose upload has changed are built and written.

    New staff names or branch codes change rows of any month, so then all are built anew.
    """
    manifest = materialize(build_ledger(spark, data_dir).manifest, "ledger-manifest") if manifest is None else manifest
    names = " ".join(_content(read_table(spark, data_dir, t)) for t in ("branch_codes", "staff"))

    def kept(register: str, table: str) -> DataFrame:
        def build(uploads: DataFrame) -> DataFrame:
            led = build_ledger(spark, data_dir, uploads)
            return led.sales if register == SALE else led.purchases

        active = manifest.where((F.col("register") == register) & (F.col("status") == "active"))
        columns = read_table(spark, data_dir, table).schema.simpleString()
        version = hashlib.sha256(f"{RULES_VERSION} {columns} {names}".encode()).hexdigest()
        return stored_rows(spark, f"{store.rstrip('/')}/{register}", active, version, build)

    return Ledger(sales=kept(SALE, "bill_lines"), purchases=kept(PURCHASE, "purchase_lines"), manifest=manifest, data_dir=data_dir,
                  written=True)


_LOCK = threading.Lock()
_CACHE: dict = {}


def ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Ledger view of ``data_dir``, written once per session and table version.

    Every report reads the same two views. They are computed once and written as Parquet (partitioned by
    month) under the session's checkpoint folder, then read back: reports get shallow plans with column
    pruning and month pruning, and a lost executor re-reads files instead of recomputing the upload rules.
    Set ``ledgerlens.cacheLedger`` to false to get the plain lazy plan, and ``ledgerlens.ledgerStore`` to a shared folder to
    keep the ledger between sessions.
    """
    if spark.conf.get("ledgerlens.cacheLedger", "true").lower() != "true":
        return build_ledger(spark, data_dir)
    key = (session_id(spark), data_dir, table_version(spark, data_dir), spark.conf.get(STORE_SETTING, None))
    with _LOCK:
        hit = _CACHE.get(key)
        if hit is not None:
            return hit
        manifest = materialize(build_ledger(spark, data_dir).manifest, "ledger-manifest")
        store = spark.conf.get(STORE_SETTING, None)
        if store:
            led = _CACHE[key] = update_ledger(spark, data_dir, store, manifest)
            return led
        led = build_ledger(spark, data_dir, manifest)
        led = Ledger(sales=materialize(led.sales, "ledger-sales", ["month"]),
                     purchases=materialize(led.purchases, "ledger-purchases", ["month"]),
                     manifest=manifest, data_dir=data_dir, written=True)
        _CACHE[key] = led
        return led


def _register_ctes(reg: str, table: str, date_col: str) -> str:
    return f"""
{reg}_mc AS (
  SELECT source_file, landed_at, strftime({date_col}, '%Y-%m') AS ym, count(*) AS n
  FROM {table} GROUP BY ALL),
{reg}_um AS (
  SELECT source_file, landed_at, sum(n) AS rows,
         first(ym ORDER BY n DESC, ym ASC) FILTER (WHERE ym IS NOT NULL) AS upload_month
  FROM {reg}_mc GROUP BY ALL),
{reg}_rep AS (
  SELECT t.*, m.upload_month,
    CASE WHEN t.{date_col} IS NOT NULL AND strftime(t.{date_col}, '%Y-%m') <> m.upload_month
              AND day(t.{date_col}) <= 12
              AND printf('%04d-%02d', year(t.{date_col}), day(t.{date_col})) = m.upload_month
         THEN make_date(year(t.{date_col}), day(t.{date_col}), month(t.{date_col}))
              + (t.{date_col} - date_trunc('day', t.{date_col}))
         ELSE t.{date_col} END AS rdate
  FROM {table} t JOIN {reg}_um m USING (source_file, landed_at)),
{reg}_days AS (
  SELECT source_file, landed_at,
         count(DISTINCT CASE WHEN strftime(rdate, '%Y-%m') = upload_month THEN rdate::DATE END) AS unique_days
  FROM {reg}_rep GROUP BY ALL),
{reg}_m AS (
  SELECT u.source_file, u.landed_at, u.upload_month, coalesce(d.unique_days, 0) AS unique_days, u.rows,
         u.landed_at = max(u.landed_at) OVER (PARTITION BY u.source_file) AS is_latest
  FROM {reg}_um u LEFT JOIN {reg}_days d USING (source_file, landed_at)),
{reg}_active AS (
  SELECT upload_month, source_file AS a_file, landed_at AS a_at FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_month
              ORDER BY unique_days DESC, rows DESC, landed_at DESC, source_file DESC) AS r
    FROM {reg}_m WHERE is_latest AND upload_month IS NOT NULL) WHERE r = 1),
{reg}_manifest AS (
  SELECT '{reg}' AS register, m.source_file, m.landed_at, m.upload_month, m.unique_days, m.rows,
    CASE WHEN m.upload_month IS NULL THEN 'error'
         WHEN a.a_file = m.source_file AND a.a_at = m.landed_at THEN 'active'
         WHEN NOT m.is_latest OR m.landed_at < a.a_at THEN 'superseded'
         ELSE 'rejected' END AS status
  FROM {reg}_m m LEFT JOIN {reg}_active a USING (upload_month)),
{reg}_rows AS (
  SELECT r.* FROM {reg}_rep r
  JOIN {reg}_manifest m ON m.source_file = r.source_file AND m.landed_at = r.landed_at AND m.status = 'active')"""


# DuckDB SQL of the ledger view, as a list of common table expressions: sales, purchases and manifest.
# Python str.title() is spelled out character by character (DuckDB has no title case function).
LEDGER_VIEW_SQL = (
    _register_ctes("sale", "bill_lines", "bill_date") + ","
    + _register_ctes("purchase", "purchase_lines", "inv_date") + ","
    + """
staff_keys AS (
  SELECT k, arg_min(emp, (pri, emp)) AS emp FROM (
    SELECT lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS k, name AS emp, 0 AS pri FROM staff
    UNION ALL
    SELECT lower(trim(regexp_replace(unnest(aliases), '\\s+', ' ', 'g'))) AS k, name AS emp, 1 AS pri FROM staff)
  WHERE k IS NOT NULL AND k <> '' GROUP BY k),
sales_base AS (
  SELECT r.source_file, r.row_no, r.landed_at, r.rdate AS bill_date, r.rdate::DATE AS day,
         strftime(r.rdate, '%Y-%m') AS month, r.inv_no,
         nullif(upper(regexp_extract(r.inv_no, '^(\\d+[A-Za-z]+)', 1)), '') AS branch_code,
         r.patient, r.mobile, nullif(regexp_replace(r.mobile, '\\D', '', 'g'), '') AS customer,
         r.product, r.qty, r.factor, r.mrp, r.disc_pct, r.disc_amt, r.tax_rate, r.item_total,
         r.billed_by, r.given_by,
         nullif(trim(regexp_replace(r.billed_by, '\\s+', ' ', 'g')), '') AS b_norm,
         nullif(trim(regexp_replace(r.given_by, '\\s+', ' ', 'g')), '') AS g_norm
  FROM sale_rows r),
sales AS (
  SELECT s.* EXCLUDE (b_norm, g_norm),
         CASE WHEN bc.branch IS NOT NULL THEN bc.branch
              WHEN s.branch_code IS NULL THEN 'Unknown branch'
              ELSE 'Unknown branch (' || s.branch_code || ')' END AS branch,
         coalesce(bc.channel, 'Unrecognized') AS channel, bc.qty_unit,
         CASE WHEN bc.qty_unit = 'pack' THEN s.qty * (CASE WHEN s.factor IS NULL OR s.factor = 0 THEN 1.0
              ELSE s.factor END) ELSE s.qty END AS units,
         CASE WHEN s.b_norm IS NULL THEN NULL ELSE coalesce(kb.emp, array_to_string(list_transform(
              range(1, length(s.b_norm) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(s.b_norm[i - 1], '\\p{L}')
              THEN upper(s.b_norm[i]) ELSE lower(s.b_norm[i]) END), '')) END AS biller,
         CASE WHEN s.g_norm IS NULL THEN NULL ELSE coalesce(kg.emp, array_to_string(list_transform(
              range(1, length(s.g_norm) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(s.g_norm[i - 1], '\\p{L}')
              THEN upper(s.g_norm[i]) ELSE lower(s.g_norm[i]) END), '')) END AS fetcher
  FROM sales_base s
  LEFT JOIN branch_codes bc ON upper(bc.code) = s.branch_code
  LEFT JOIN staff_keys kb ON kb.k = lower(s.b_norm)
  LEFT JOIN staff_keys kg ON kg.k = lower(s.g_norm)),
purchases_base AS (
  SELECT r.source_file, r.row_no, r.landed_at, r.rdate AS inv_date, r.rdate::DATE AS day,
         strftime(r.rdate, '%Y-%m') AS month, r.inv_no, r.supplier, r.invoice_amount, r.product, r.qty,
         r.free_qty, r.factor, CASE WHEN r.factor IS NULL OR r.factor = 0 THEN 1.0 ELSE r.factor END AS f,
         r.mrp, r.sale_rate, r.disc_pct, r.disc_amt, r.tax_rate, r.item_total, r.created_by, r.upload_month,
         nullif(trim(regexp_replace(r.created_by, '\\s+', ' ', 'g')), '') AS c_norm
  FROM purchase_rows r),
purchases AS (
  SELECT p.* EXCLUDE (c_norm),
         CASE WHEN p.c_norm IS NULL THEN NULL ELSE coalesce(kc.emp, array_to_string(list_transform(
              range(1, length(p.c_norm) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(p.c_norm[i - 1], '\\p{L}')
              THEN upper(p.c_norm[i]) ELSE lower(p.c_norm[i]) END), '')) END AS entered_by
  FROM purchases_base p LEFT JOIN staff_keys kc ON kc.k = lower(p.c_norm)),
manifest AS (SELECT * FROM sale_manifest UNION ALL SELECT * FROM purchase_manifest)
""")


def with_ledger(sql: str) -> str:
    """Prefix a DuckDB query over ``sales``/``purchases``/``manifest`` with the ledger view CTEs."""
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return "WITH " + LEDGER_VIEW_SQL + ",\n" + body[4:]
    return "WITH " + LEDGER_VIEW_SQL + "\n" + body


# DuckDB SQL of the upload manifest (register_ingest).
REGISTER_MANIFEST_SQL = with_ledger(
    "SELECT register, source_file, landed_at, upload_month, unique_days, rows, status FROM manifest")
