"""What was agreed with each employee: current pay terms, and the answers to the shift commitment form that wait for approval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import collapse_spaces
from ledgerlens.sources.ledger import staff_lookup, with_staff_key
from ledgerlens.sources.tables import read_table

# Answers of the form that are targets.
TARGETS = ["sales_per_day", "bills_per_day", "fetch_per_day", "products_fetched", "entry_per_day"]
TIMES = ["start_time", "break_out", "break_in", "end_time"]


def current_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms saved last for each employee (staff key `employee`)."""
    terms = with_staff_key(read_table(spark, data_dir, "pay_terms"), staff_lookup(read_table(spark, data_dir, "staff")), "employee", "who")
    first = terms.where("who is not null").groupBy("who", "saved_at").agg(F.min_by(F.struct(*terms.columns), "employee").alias("t"))
    latest = first.groupBy("who").agg(F.max_by("t", "saved_at").alias("t"))
    return latest.select(F.col("who").alias("employee"), *(F.col(f"t.{c}") for c in terms.columns if c not in ("who", "employee")))


def clock_time(text: Column) -> Column:
    """'HH:mm' from '9:30', '09:30:00' or a fraction of a day such as '0.395833'; null for anything else."""
    text = F.trim(text)
    hour, minute = (F.regexp_extract(text, r"^(\d{1,2}):(\d{2})(:\d{2})?$", i).try_cast("int") for i in (1, 2))
    part = F.when(text.rlike(r"^0?\.\d+$|^0$"), F.round(text.try_cast("double") * 1440).cast("int") % 1440)
    minutes = F.coalesce(F.when((hour < 24) & (minute < 60), hour * 60 + minute), part)
    return F.when(minutes.isNotNull(), F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), minutes % 60))


def _letters(name: Column) -> Column:
    letters = F.lower(F.regexp_replace(name, r"[^\p{L}]", ""))
    return F.when(letters != "", letters)


def incomplete_names(staff: DataFrame) -> DataFrame:
    """(letters, employee): who is meant by a name of which only the letters count, or only the first name is given.

    A full name goes before an alias and that before a first name. Letters that stand for several people at the first of these
    that fits stand for nobody.
    """
    alias = F.explode_outer("aliases")
    forms = staff.select(_letters(F.col("name")).alias("letters"), F.lit(0).alias("rank"), F.col("name").alias("employee")).union(
        staff.select(alias.alias("a"), "name").select(_letters(F.col("a")), F.lit(1), "name")).union(
        staff.select(_letters(F.split(F.trim("name"), r"\s+")[0]), F.lit(2), "name"))
    people = forms.where("letters is not null").groupBy("letters", "rank").agg(
        F.min("employee").alias("low"), F.max("employee").alias("high"))
    best = people.groupBy("letters").agg(F.min_by(F.struct("low", "high"), "rank").alias("p"))
    return best.where("p.low = p.high").select("letters", F.col("p.low").alias("employee"))


def commitments_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the commitment form that the owner has still to decide on: the latest of each person.

    Names are taken as typed, without regard to dots, spaces and case, or as a first name that only one employee has. An answer
    whose name fits nobody, or several people, keeps a row under the name as typed, without an employee. Answers without
    a name are left out, and so is a person whose latest answer is the approved one. Times that can't be read are null.
    """
    answers = read_table(spark, data_dir, "commitment_answers").withColumn("name", collapse_spaces("name")).where("name is not null")
    people = incomplete_names(read_table(spark, data_dir, "staff"))
    answers = answers.withColumn("letters", _letters(F.col("name"))).join(people, "letters", "left")
    person = F.coalesce(F.concat(F.lit("="), "employee"), F.concat(F.lit("?"), F.lower("name")))
    order = F.struct("submitted_at", "answer_id")
    latest = answers.groupBy(person.alias("person")).agg(
        F.max_by(F.struct(*answers.columns), order).alias("a"), F.count("*").alias("answers")).select("a.*", "answers")
    approved = current_terms(spark, data_dir).select("employee", F.col("approved_answer").alias("submitted_at"))
    waiting = latest.join(approved, ["employee", "submitted_at"], "left_anti")
    targets = F.filter(F.array(*(F.struct(F.lit(t).alias("measure"), F.col(t).alias("target")) for t in TARGETS)), lambda t: t["target"] > 0)
    promised = F.filter(F.split(F.coalesce("promises", F.lit("")), ","), lambda p: F.trim(p) != "")
    return waiting.select("employee", "name", "submitted_at", "answers", F.lower("shift").startswith("half").alias("half_day"),
                          *(clock_time(F.col(t)).alias(t) for t in TIMES), "off_day", targets.alias("targets"),
                          F.size(promised).alias("promises"), "signed")
