"""Column expressions shared by the plans. All are built-in Spark expressions (codegen, JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading series code of a bill number: digits followed by letters, e.g. 2425ABC in 2425ABC00101.
BRANCH_CODE_PATTERN = r"^(\d+[A-Za-z]+)"
UNKNOWN_BRANCH = "Unknown branch"
UNRECOGNIZED_CHANNEL = "Unrecognized"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(x: Column, lo: float, hi: float) -> Column:
    """least(greatest(x, lo), hi) - null stays null."""
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def safe_div(num: Column, den: Column, default=None) -> Column:
    """num/den when den > 0, else ``default`` (null when None)."""
    out = F.when(den > 0, num / den)
    return out if default is None else out.otherwise(F.lit(default))


def one_if_zero(c: str | Column) -> Column:
    """Units-per-pack factor: 0 or null counts as 1."""
    c = col_(c)
    return F.when(c.isNull() | (c == 0), F.lit(1.0)).otherwise(c.cast("double"))


def month_of(ts: str | Column) -> Column:
    return F.date_format(col_(ts), "yyyy-MM")


def month_index(month: str | Column) -> Column:
    """'yyyy-MM' -> year*12 + month-1, for month range frames."""
    m = col_(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def month_from_index(idx: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def next_month(month: str | Column) -> Column:
    return month_from_index(month_index(month) + 1)


def days_in_month(month: str | Column) -> Column:
    first = F.to_date(F.concat(col_(month), F.lit("-01")))
    return F.dayofmonth(F.last_day(first))


def is_timed(ts: str | Column) -> Column:
    """A stamp at exactly 00:00 means no time was recorded."""
    t = col_(ts)
    return (F.hour(t) != 0) | (F.minute(t) != 0)


def minute_of_day(ts: str | Column) -> Column:
    t = col_(ts)
    return F.hour(t) * 60 + F.minute(t)


def weekday0(d: str | Column) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(col_(d))


def collapse_spaces(c: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one space; blank becomes null."""
    s = F.trim(F.regexp_replace(col_(c), r"\s+", " "))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def python_title(c: str | Column) -> Column:
    """Title case as Python's str.title(): upper after any non-letter, lower after a letter.

    Spark's initcap only capitalises after white space, which differs on names like O'NEIL or A.KUMAR.
    """
    parts = F.split(F.lower(col_(c)), r"(?<=[^\p{L}])")
    return F.array_join(
        F.transform(parts, lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.substring(x, 2, 1 << 30))),
        "")


def branch_code(inv_no: str | Column) -> Column:
    """Upper-case series code at the start of a bill number, null when there is none."""
    code = F.upper(F.regexp_extract(col_(inv_no), BRANCH_CODE_PATTERN, 1))
    return F.when(code == "", F.lit(None).cast("string")).otherwise(code)


def branch_label(code: Column, mapped_branch: Column) -> Column:
    """Branch name; 'Unknown branch (CODE)' for an unmapped code, 'Unknown branch' without one."""
    return (F.when(mapped_branch.isNotNull(), mapped_branch)
            .when(code.isNull(), F.lit(UNKNOWN_BRANCH))
            .otherwise(F.concat(F.lit(UNKNOWN_BRANCH + " ("), code, F.lit(")"))))


def digits_only(c: str | Column) -> Column:
    """Digits of a phone number; null when it has none."""
    d = F.regexp_replace(col_(c), r"\D", "")
    return F.when(d == "", F.lit(None).cast("string")).otherwise(d)


def customer_code(digits: str | Column) -> Column:
    """Pseudonymous customer code: 'Cust_' + first 6 hex characters of SHA-256 of the digits."""
    d = col_(digits)
    return F.when(d.isNotNull(), F.concat(F.lit("Cust_"), F.substring(F.sha2(d, 256), 1, 6)))


def pretax(item_total: str | Column, tax_rate: str | Column) -> Column:
    return col_(item_total) / (1 + F.coalesce(col_(tax_rate), F.lit(0.0)) / 100)


def margin_pct(profit: Column, base: Column, default=0.0) -> Column:
    """round(profit/base*100, 1) when base > 0, else the default."""
    out = F.when(base > 0, F.round(profit / base * 100, 1))
    return out if default is None else out.otherwise(F.lit(default))


def clock_text(hours: Column) -> Column:
    """Decimal hours -> 'HH:MM' (minutes rounded, hour taken mod 24); null stays null."""
    total = F.round(hours * 60).cast("long")
    h = F.floor(total / 60) % 24
    m = total % 60
    return F.when(hours.isNotNull(), F.format_string("%02d:%02d", h.cast("int"), m.cast("int")))


def capped_growth(latest: Column, previous: Column, lo: float = -0.3, hi: float = 0.5) -> Column:
    """clip((latest - previous)/previous, lo, hi), 0 when previous <= 0 or missing."""
    return F.when(previous > 0, clip((latest - previous) / previous, lo, hi)).otherwise(F.lit(0.0))
