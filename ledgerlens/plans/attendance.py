"""Attendance and leave: punches from the attendance site, open days, absence streaks, leave requests and
loss-of-pay days.

Attendance rows name people by the site's spelling (``site_name``); they are matched to the staff list
(exact, then trimmed and case-insensitive). Dates are 'dd/MM/yyyy' text; rows whose date does not parse are
dropped. Per-person calendars are built with ``sequence`` between the person's first and last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.staff import shift_day_rows_of
from ledgerlens.sources.ledger import ledger
from ledgerlens.sources.tables import read_table

# A punch counts between 05:00 and 23:00; the shop is open on a day with at least 3 people in.
PUNCH_FROM, PUNCH_TO = 5 * 60, 23 * 60
OPEN_MIN_PEOPLE = 3
LEAVE_LOOKBACK_DAYS = 30
STATUS_ORDER = {"approved": 0, "pending": 1, "rejected": 2}
REASON_ABSENT = "absent without leave"
REASON_LEAVE = "leave not approved / no paid days left"


def _att_date():
    return F.to_date(F.try_to_timestamp(F.col("att_date"), F.lit("dd/MM/yyyy")))


def _norm(c):
    return F.lower(F.trim(c))


def match_staff(att: DataFrame, staff: DataFrame, exact_first: bool = True) -> DataFrame:
    """Add emp_code and employee (staff name) by site_name: exact spelling first, then trimmed and
    case-insensitive. Unmatched rows get nulls."""
    norm_map = (staff.select(_norm("site_name").alias("_k"), F.col("emp_code").alias("_e2"), F.col("name").alias("_n2"))
                .groupBy("_k").agg(F.min_by(F.struct("_e2", "_n2"), "_e2").alias("_m2")))
    out = att.join(norm_map, _norm(att["site_name"]) == F.col("_k"), "left")
    if exact_first:
        exact = (staff.select(F.col("site_name").alias("_s"), F.col("emp_code").alias("_e1"), F.col("name").alias("_n1"))
                 .groupBy("_s").agg(F.min_by(F.struct("_e1", "_n1"), "_e1").alias("_m1")))
        out = out.join(exact, out["site_name"] == F.col("_s"), "left")
        return (out.withColumn("emp_code", F.coalesce(F.col("_m1._e1"), F.col("_m2._e2")))
                .withColumn("employee", F.coalesce(F.col("_m1._n1"), F.col("_m2._n2")))
                .drop("_s", "_m1", "_k", "_m2"))
    return (out.withColumn("emp_code", F.col("_m2._e2")).withColumn("employee", F.col("_m2._n2"))
            .drop("_k", "_m2"))


def attendance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: present and absent days, absence streaks of 2+ days, weekend vs weekday absences."""
    att = read_table(spark, data_dir, "attendance").withColumn("day", _att_date()).where(F.col("day").isNotNull())
    att = (att.groupBy("site_name", "day")
           .agg(F.max(F.struct("flag", "in_time", "out_time", "branch")).alias("_r"))
           .select("site_name", "day", "_r.*"))
    m = match_staff(att, read_table(spark, data_dir, "staff")).where(F.col("employee").isNotNull())
    span = m.groupBy("employee").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    cal = span.select("employee", "first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    per_day = m.groupBy("employee", "day").agg(
        F.max(F.col("flag").isin("P", "HD")).alias("_present"), F.max(F.col("flag") == "A").alias("_a"),
        F.max(F.col("flag").isin("WO", "L")).alias("_off"), F.count(F.col("in_time")).alias("_punch"))
    d = cal.join(per_day, ["employee", "day"], "left")
    absent = F.coalesce(F.col("_a"), F.lit(False)) | (F.col("_present").isNull() & F.col("_off").isNull())
    present = F.coalesce(F.col("_present"), F.lit(False))
    d = d.withColumn("absent", absent & ~present).withColumn("present", present)
    a = d.where("absent").withColumn(
        "_grp", F.date_sub("day", F.row_number().over(Window.partitionBy("employee").orderBy("day")).cast("int")))
    runs = a.groupBy("employee", "_grp").agg(F.count(F.lit(1)).alias("_len"))
    streaks = runs.groupBy("employee").agg(F.count_if(F.col("_len") >= 2).alias("streaks"),
                                           F.max("_len").alias("longest_streak"))
    g = d.groupBy("employee", "first_day", "last_day").agg(
        F.count_if("present").alias("present"), F.count_if("absent").alias("absent"),
        F.count_if(F.col("absent") & (F.weekday("day") >= 5)).alias("weekend_absent"),
        F.count_if(F.col("absent") & (F.weekday("day") < 5)).alias("weekday_absent"),
        F.sum(F.coalesce("_punch", F.lit(0))).alias("_punches"))
    return (g.join(streaks, "employee", "left")
            .select("employee", "first_day", "last_day", "present", "absent",
                    F.coalesce("streaks", F.lit(0)).cast("long").alias("streaks"),
                    F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
                    "weekend_absent", "weekday_absent",
                    F.when(F.col("present") > 0, F.col("_punches") / F.col("present")).alias("punches_per_day")))


def current_leave(leave: DataFrame) -> DataFrame:
    """The current row per (emp_code, leave_date): latest requested_at, ties approved > pending > rejected."""
    rank = F.coalesce(F.element_at(F.create_map(*[x for k, v in STATUS_ORDER.items() for x in (F.lit(k), F.lit(v))]),
                                   F.col("status")), F.lit(9))
    w = Window.partitionBy("emp_code", "leave_date").orderBy(F.desc("requested_at"), rank)
    return leave.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def leave_kind():
    return (F.when(F.col("pay_type") == "salary_cut", "lop").when(F.col("leave_type") == "sick", "sick")
            .otherwise("paid"))


def leave_status(spark: SparkSession, data_dir: str, as_of: str = "2026-03-31") -> DataFrame:
    """Current leave requests from 30 days before as_of: who is off on the as-of day, which requests wait."""
    cur = current_leave(read_table(spark, data_dir, "leave_days"))
    day = F.to_date(F.lit(as_of))
    cur = cur.where(F.col("leave_date") >= F.date_sub(day, LEAVE_LOOKBACK_DAYS))
    staff = read_table(spark, data_dir, "staff").select("emp_code", "name")
    return (cur.join(staff, "emp_code", "left")
            .select("emp_code", "name", "leave_date", leave_kind().alias("kind"), "status",
                    ((F.col("status") == "approved") & (F.col("leave_date") == day)).alias("off_today"),
                    (F.col("status") == "pending").alias("waiting")))


def _punch_minute():
    t = F.try_to_timestamp(F.col("in_time"), F.lit("H:mm"))
    return F.hour(t) * 60 + F.minute(t)


def punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance rows with a plausible punch-in, matched to staff (trimmed, case-insensitive)."""
    att = read_table(spark, data_dir, "attendance").withColumn("day", _att_date()).where(F.col("day").isNotNull())
    att = att.withColumn("minute", _punch_minute()).where(F.col("minute").between(PUNCH_FROM, PUNCH_TO))
    return match_staff(att, read_table(spark, data_dir, "staff"), exact_first=False).where(F.col("emp_code").isNotNull())


def first_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and day: the first plausible punch-in (minute of day) and the later ones."""
    p = punches(spark, data_dir)
    g = p.groupBy("emp_code", "day").agg(F.array_sort(F.collect_list("minute")).alias("_m"))
    return g.select("emp_code", "day", F.col("_m")[0].cast("int").alias("first_in"),
                    F.slice("_m", 2, F.greatest(F.size("_m") - 1, F.lit(0))).cast("array<int>").alias("later_ins"))


def performance_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, month and category: target against achieved quantity and amount, and the amount earned.

    Only the latest export of an employee's month counts. Names that match nobody in the staff list are left out.
    """
    charts = match_staff(read_table(spark, data_dir, "target_charts"), read_table(spark, data_dir, "staff"), exact_first=False)
    month = Window.partitionBy("emp_code", "month")
    latest = charts.where("emp_code is not null").withColumnRenamed("chart_month", "month").withColumn(
        "latest", F.max("exported_at").over(month)).where("exported_at <=> latest")
    sums = latest.groupBy("emp_code", "month", F.lower(F.trim("category")).alias("category")).agg(
        *[F.sum(c).alias(c) for c in ("target_qty", "achieved_qty", "target_amount", "achieved_amount")],
        F.sum("earned_amount").alias("earned"))
    return sums.withColumn("achieved_pct", F.when(
        F.col("target_qty") > 0, 100 * F.col("achieved_qty") / F.col("target_qty"))).withColumn(
        "total_earned", F.coalesce(F.sum("earned").over(month), F.lit(0.0)))


def open_days_frame(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    p = punches(spark, data_dir)
    raw = read_table(spark, data_dir, "attendance").withColumn("day", _att_date())
    asof = (raw.agg(F.date_add(F.max("day"), 1).alias("as_of")) if as_of is None
            else spark.range(1).select(F.to_date(F.lit(as_of)).alias("as_of")))
    g = p.groupBy("day").agg(F.countDistinct("emp_code").alias("people"))
    return (g.crossJoin(asof)
            .where((F.col("people") >= OPEN_MIN_PEOPLE) & (F.col("day") < F.col("as_of")) & (F.weekday("day") != 6))
            .select("day", "people"))


def open_days(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Days the shop counts as open: Monday-Saturday before as_of with at least three people punched in."""
    return open_days_frame(spark, data_dir, as_of)


def absences(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Loss-of-pay days per employee: open days without punch, bill activity or approved leave (from the
    first day the person was seen that month), plus salary-cut leave, each with a reason."""
    staff = read_table(spark, data_dir, "staff").select("emp_code", F.col("name").alias("employee"))
    fp = first_punches(spark, data_dir).select("emp_code", "day")
    stamps = shift_day_rows_of(ledger(spark, data_dir)).select("employee", "day")
    stamp_days = stamps.join(staff, "employee").select("emp_code", "day")
    seen = fp.unionByName(stamp_days).distinct().withColumn("month", F.date_format("day", "yyyy-MM"))
    first_seen = seen.groupBy("emp_code", "month").agg(F.min("day").alias("first_seen"))
    od = open_days_frame(spark, data_dir, as_of).select("day").withColumn("month", F.date_format("day", "yyyy-MM"))
    cur = current_leave(read_table(spark, data_dir, "leave_days"))
    approved = cur.where(F.col("status") == "approved").select("emp_code", F.col("leave_date").alias("day"))
    cand = (first_seen.join(od, "month").where(F.col("day") >= F.col("first_seen"))
            .join(seen.select("emp_code", "day"), ["emp_code", "day"], "left_anti")
            .join(approved, ["emp_code", "day"], "left_anti")
            .select("emp_code", "month", "day", F.lit(REASON_ABSENT).alias("reason"), F.lit(1).alias("_p")))
    lop = (cur.where(F.col("pay_type") == "salary_cut")
           .select("emp_code", F.date_format("leave_date", "yyyy-MM").alias("month"), F.col("leave_date").alias("day"),
                   F.lit(REASON_LEAVE).alias("reason"), F.lit(0).alias("_p")))
    both = cand.unionByName(lop)
    return (both.groupBy("emp_code", "day").agg(F.min_by(F.struct("month", "reason"), "_p").alias("_x"))
            .select("emp_code", F.col("_x.month").alias("month"), "day", F.col("_x.reason").alias("reason")))


# DuckDB SQL of first_punches.
FIRST_PUNCHES_SQL = """
WITH s AS (SELECT lower(trim(site_name)) AS k, min(emp_code) AS emp_code FROM staff GROUP BY 1),
p AS (SELECT s.emp_code, try_strptime(att_date, '%d/%m/%Y')::DATE AS day,
             hour(try_strptime(in_time, '%H:%M')) * 60 + minute(try_strptime(in_time, '%H:%M')) AS minute
      FROM attendance a JOIN s ON lower(trim(a.site_name)) = s.k
      WHERE try_strptime(att_date, '%d/%m/%Y') IS NOT NULL),
q AS (SELECT emp_code, day, list_sort(list(minute)) AS m FROM p WHERE minute BETWEEN 300 AND 1380 GROUP BY ALL)
SELECT emp_code, day, m[1]::INT AS first_in, m[2:]::INT[] AS later_ins FROM q
"""

# DuckDB SQL of open_days (as_of = the day after the last attendance date).
OPEN_DAYS_SQL = """
WITH s AS (SELECT lower(trim(site_name)) AS k, min(emp_code) AS emp_code FROM staff GROUP BY 1),
p AS (SELECT s.emp_code, try_strptime(att_date, '%d/%m/%Y')::DATE AS day,
             hour(try_strptime(in_time, '%H:%M')) * 60 + minute(try_strptime(in_time, '%H:%M')) AS minute
      FROM attendance a JOIN s ON lower(trim(a.site_name)) = s.k
      WHERE try_strptime(att_date, '%d/%m/%Y') IS NOT NULL),
cutoff AS (SELECT max(try_strptime(att_date, '%d/%m/%Y')::DATE) + 1 AS d FROM attendance)
SELECT day, count(DISTINCT emp_code) AS people FROM p
WHERE minute BETWEEN 300 AND 1380 AND isodow(day) <> 7 AND day < (SELECT d FROM cutoff)
GROUP BY day HAVING count(DISTINCT emp_code) >= 3
"""

# DuckDB SQL of leave_status (as_of = 2026-03-31).
LEAVE_STATUS_SQL = """
WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_code, leave_date ORDER BY requested_at DESC,
         CASE status WHEN 'approved' THEN 0 WHEN 'pending' THEN 1 WHEN 'rejected' THEN 2 ELSE 9 END) AS r
  FROM leave_days) WHERE r = 1)
SELECT c.emp_code, s.name, leave_date,
       CASE WHEN pay_type = 'salary_cut' THEN 'lop' WHEN leave_type = 'sick' THEN 'sick' ELSE 'paid' END AS kind,
       status, status = 'approved' AND leave_date = DATE '2026-03-31' AS off_today, status = 'pending' AS waiting
FROM c LEFT JOIN staff s USING (emp_code) WHERE leave_date >= DATE '2026-03-31' - 30
"""

# DuckDB SQL of attendance_gaps.
ATTENDANCE_GAPS_SQL = """
WITH a AS (SELECT site_name, try_strptime(att_date, '%d/%m/%Y')::DATE AS day,
                  max({'flag': flag, 'in_time': in_time, 'out_time': out_time, 'branch': branch}) AS r
           FROM attendance WHERE try_strptime(att_date, '%d/%m/%Y') IS NOT NULL GROUP BY 1, 2),
ex AS (SELECT site_name AS s, min(name) AS n1 FROM staff GROUP BY 1),
nm AS (SELECT lower(trim(site_name)) AS k, arg_min(name, emp_code) AS n2 FROM staff GROUP BY 1),
m AS (SELECT a.day, a.r.flag AS flag, a.r.in_time AS in_time, coalesce(ex.n1, nm.n2) AS employee
      FROM a LEFT JOIN ex ON ex.s = a.site_name LEFT JOIN nm ON nm.k = lower(trim(a.site_name))),
mm AS (SELECT * FROM m WHERE employee IS NOT NULL),
span AS (SELECT employee, min(day) AS first_day, max(day) AS last_day FROM mm GROUP BY employee),
cal AS (SELECT employee, first_day, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM span),
pd AS (SELECT employee, day, bool_or(flag IN ('P', 'HD')) AS pr, bool_or(flag = 'A') AS ab,
              bool_or(flag IN ('WO', 'L')) AS off, count(in_time) AS punch FROM mm GROUP BY ALL),
d AS (SELECT c.*, coalesce(pd.pr, false) AS present,
             (coalesce(pd.ab, false) OR (pd.pr IS NULL AND pd.off IS NULL)) AND NOT coalesce(pd.pr, false) AS absent,
             coalesce(pd.punch, 0) AS punch
      FROM cal c LEFT JOIN pd USING (employee, day)),
runs AS (SELECT employee, day - (row_number() OVER (PARTITION BY employee ORDER BY day))::INT AS grp FROM d WHERE absent),
rl AS (SELECT employee, count(*) AS len FROM runs GROUP BY employee, grp),
st AS (SELECT employee, count(*) FILTER (WHERE len >= 2) AS streaks, max(len) AS longest_streak FROM rl GROUP BY employee)
SELECT d.employee, first_day, last_day, count(*) FILTER (WHERE present) AS present,
       count(*) FILTER (WHERE absent) AS absent, coalesce(any_value(st.streaks), 0) AS streaks,
       coalesce(any_value(st.longest_streak), 0) AS longest_streak,
       count(*) FILTER (WHERE absent AND isodow(day) >= 6) AS weekend_absent,
       count(*) FILTER (WHERE absent AND isodow(day) < 6) AS weekday_absent,
       CASE WHEN count(*) FILTER (WHERE present) > 0 THEN sum(punch) / count(*) FILTER (WHERE present) END
         AS punches_per_day
FROM d LEFT JOIN st USING (employee) GROUP BY d.employee, first_day, last_day
"""
