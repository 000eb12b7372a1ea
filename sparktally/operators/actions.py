"""Shop user-action logs: stages, category funnels, hot categories and sessions.

A raw action line has 13 '_'-separated fields.  Field 6 is the clicked category
(``-1`` for none), field 8 the ordered categories and field 10 the paid categories
(comma lists, the text ``null`` for none).  A line feeds exactly one stage, by
priority: a click if field 6 is set, else an order per element of field 8, else a
payment per element of field 10, else nothing.  A line that lacks a field these rules
read is *short*; jobs set it aside rather than guess.

Every count here is one pass with map-side partial aggregation, so hot categories or
dates cost no more shuffle than cold ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import field, field_count, split_fields, with_fields
from sparktally.operators.ranking import top_k, top_n_per_group

SEP = "_"
NO_CLICK = "-1"      # field 6 when the line is not a click
NO_LIST = "null"     # fields 8 to 11 when the list is empty
RECORD_FIELDS = 13

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DIGITS_TEXT = r"\A[0-9]+\z"


def _stage(f: Column) -> Column:
    """'click', 'order', 'pay', NULL for no stage, or 'short' when a needed field is missing."""
    n = F.size(f)
    click, order, pay = field(f, 6), field(f, 8), field(f, 10)
    return (F.when(n < 7, F.lit("short"))
            .when(click != NO_CLICK, F.lit("click"))
            .when(n < 9, F.lit("short"))
            .when(order != NO_LIST, F.lit("order"))
            .when(n < 11, F.lit("short"))
            .when(pay != NO_LIST, F.lit("pay")))


def _categories(f: Column, stage: Column) -> Column:
    """The categories a line contributes to its stage: one click, or every list element."""
    return (F.when(stage == "click", F.array(field(f, 6)))
            .when(stage == "order", split_fields(field(f, 8), ","))
            .when(stage == "pay", split_fields(field(f, 10), ",")))


def with_stage(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``_f`` (fields), ``n_fields``, ``status`` ('ok' or 'short') and ``stage``."""
    staged = with_fields(lines, SEP, line).withColumn("_stage", _stage(F.col("_f")))
    return (staged.withColumn("n_fields", field_count("_f"))
            .withColumn("status", F.when(F.col("_stage") == "short", "short").otherwise("ok"))
            .withColumn("stage", F.when(F.col("_stage") != "short", F.col("_stage")))
            .drop("_stage"))


def check_lines(lines: DataFrame) -> DataFrame:
    """Validation report: ``file_name, line_no, n_fields, status, line`` for every row."""
    return with_stage(lines).select("file_name", "line_no", "n_fields", "status", "line")


def stages(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per category contribution: ``*keep, category, stage``; short lines give none."""
    s = with_stage(lines).where(F.col("stage").isNotNull())
    return s.select(*keep, F.explode(_categories(F.col("_f"), F.col("stage"))).alias("category"), "stage")


def category_funnel(lines: DataFrame, by_fields: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """Clicks, orders and payments per category, 0 when absent.

    ``by_fields`` adds grouping keys taken from the line as written, as (name, position)
    pairs; ``(("day", 0),)`` gives a funnel per action date.
    """
    s = with_stage(lines).where(F.col("stage").isNotNull())
    keys = [field("_f", i).alias(name) for name, i in by_fields]
    exploded = s.select(*keys, F.explode(_categories(F.col("_f"), F.col("stage"))).alias("category"),
                        "stage")
    return exploded.groupBy(*[name for name, _ in by_fields], "category").agg(
        F.count_if(F.col("stage") == "click").alias("clicks"),
        F.count_if(F.col("stage") == "order").alias("orders"),
        F.count_if(F.col("stage") == "pay").alias("payments"))


def funnel_order() -> list[Column]:
    """Clicks, then orders, then payments, all descending; ties by category."""
    return [F.desc("clicks"), F.desc("orders"), F.desc("payments"), F.asc("category")]


def hot_categories(funnel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best categories by clicks, then orders, then payments; ``rank`` from 1."""
    return top_k(funnel, funnel_order(), k).select("rank", "category", "clicks", "orders", "payments")


def session_clicks(lines: DataFrame) -> DataFrame:
    """Clicks per (category, session) over click lines: ``category, session_id, clicks``."""
    s = with_stage(lines).where(F.col("stage") == "click")
    return (s.select(field("_f", 6).alias("category"), field("_f", 2).alias("session_id"))
            .groupBy("category", "session_id").agg(F.count(F.lit(1)).alias("clicks")))


def top_sessions(lines: DataFrame, hot: DataFrame, n: int = 10) -> DataFrame:
    """For each hot category, its ``n`` sessions with most clicks (ties by session id).

    ``hot`` is a ranked top-k result, so its size is bounded by ``k`` and it is broadcast.
    """
    clicks = session_clicks(lines).join(F.broadcast(hot.select("category")), "category", "left_semi")
    ranked = top_n_per_group(clicks, ["category"], [F.desc("clicks"), F.asc("session_id")], n)
    return ranked.select("category", "rank", "session_id", "clicks")


def _null_if(c: Column, sentinel: str) -> Column:
    return F.when(c != sentinel, c)


def _list(c: Column) -> Column:
    return F.when(c != NO_LIST, split_fields(c, ","))


def _digits(c: Column) -> Column:
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("bigint"))


def with_record_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_f`` and ``n_fields``; a record line has exactly 13 fields."""
    return with_fields(lines, SEP).withColumn("n_fields", field_count("_f"))


def records(lines: DataFrame) -> DataFrame:
    """Typed action records from lines with exactly 13 fields; other lines give no row."""
    f = F.col("_f")
    date_text, time_text = field(f, 0), field(f, 4)
    return (with_record_fields(lines).where(F.col("n_fields") == RECORD_FIELDS).select(
        "file_name", "line_no",
        F.when(date_text.rlike(DATE_TEXT), F.try_to_date(date_text, "yyyy-MM-dd")).alias("action_date"),
        _digits(field(f, 1)).alias("user_id"),
        field(f, 2).alias("session_id"),
        _digits(field(f, 3)).alias("page_id"),
        F.when(time_text.rlike(TIME_TEXT),
               F.try_to_timestamp(F.concat(time_text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
               ).alias("action_time"),
        _null_if(field(f, 5), NO_LIST).alias("search_keyword"),
        _null_if(field(f, 6), NO_CLICK).alias("click_category"),
        _null_if(field(f, 7), NO_CLICK).alias("click_product"),
        _list(field(f, 8)).alias("order_categories"),
        _list(field(f, 9)).alias("order_products"),
        _list(field(f, 10)).alias("pay_categories"),
        _list(field(f, 11)).alias("pay_products"),
        field(f, 12).alias("city_id")))
