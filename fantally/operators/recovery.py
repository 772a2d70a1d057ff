"""Recovery of posts that line-based, positional parsing of a feed file drops or misreads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    octet_length,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from fantally.functions.csv_fields import (
    unquote_field,
    has_unbalanced_quotes,
    is_blank,
    split_raw_fields,
    parse_integer,
)
from fantally.functions.times import floor_div
from fantally.operators.ordering import (
    RunningAggregate,
    greatest_before,
    running_sum,
    with_running_aggregate_by_period,
)
from fantally.operators.rows import with_column_computed_once
from fantally.sources.feed_csv import FIELDS, HEADER

LINES_PER_TASK = 1_000_000


def recover_records(lines: DataFrame) -> DataFrame:
    """Find and parse the records in ``(file_id, line_no, line)`` rows that need a ``repair``.

    - ``joined``: two consecutive lines that each have unbalanced quotes, paired in file order.
    - ``reordered``: the nearest preceding header lists the five columns in a different order.
    - ``headerless``: the record is on line 1, which the live reader treats as the header.

    Each record gets the first repair type that applies and the line number it starts on.
    """
    header_names = HEADER.split(",")
    repair_type = (
        when(col("lines") == 2, "joined")
        .when(col("header") != HEADER, "reordered")
        .when(col("line_no") == 1, "headerless")
    )
    repaired = (
        _merge_split_records(_find_repair_candidates(lines))
        .withColumn("repair", repair_type)
        .dropna(subset="repair")
    )
    column_order = split(coalesce("header", lit(HEADER)), ",")
    field_cols = [
        unquote_field(get("fields", array_position(column_order, name) - 1)).alias(
            field
        )
        for name, field in zip(header_names, FIELDS)
    ]
    return (
        with_column_computed_once(repaired, "fields", split_raw_fields("record"))
        .select("file_id", "line_no", "repair", *field_cols)
        .withColumn("id", parse_integer(col("id"), "int"))
    )


def _with_running_values_by_line(
    lines: DataFrame, aggs: dict[str, RunningAggregate], *keys: str
) -> DataFrame:
    chunk_id = floor_div(col("line_no"), LINES_PER_TASK)
    return with_running_aggregate_by_period(
        lines, aggs, chunk_id, ["line_no"], ["file_id", *keys]
    )


def _find_repair_candidates(lines: DataFrame) -> DataFrame:
    """Return the lines that may need repair, each with its preceding ``header``.

    Consecutive lines with unbalanced quotes share a ``run`` ID.
    """
    line = col("line")
    line_no = col("line_no")
    is_unbalanced = col("is_odd")
    is_header = (octet_length(line) == len(HEADER)) & (
        sort_array(split(line, ",")) == lit(sorted(HEADER.split(",")))
    )
    without_bom = when(line.startswith("\N{BYTE ORDER MARK}"), substr(line, lit(2)))
    flagged = lines.withColumn("line", coalesce(without_bom, line)).withColumns(
        {"is_header": is_header, "is_odd": has_unbalanced_quotes(line)}
    )
    preceding_aggs = {
        "header": greatest_before(when(col("is_header"), struct(line_no, line))),
        "last_even": greatest_before(when(~is_unbalanced, line_no)),
    }
    return (
        _with_running_values_by_line(flagged, preceding_aggs)
        .withColumn("header", col("header.line"))
        .filter(~col("is_header") & ~is_blank(line))
        .filter(is_unbalanced | (col("header") != HEADER) | (line_no == 1))
        .withColumn("run", when(is_unbalanced, col("last_even")).otherwise(line_no))
    )


def _merge_split_records(candidates: DataFrame) -> DataFrame:
    """Assemble each ``record`` from one or two lines, with the line count in ``lines``."""
    numbered = _with_running_values_by_line(
        candidates, {"place": running_sum(lit(1))}, "is_odd", "run"
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    return numbered.groupBy(
        "file_id", "is_odd", "run", expr("(place + 1) div 2"), "header"
    ).agg(
        F.min("line_no").alias("line_no"),
        count("*").alias("lines"),
        array_join(sorted_lines, "\n").alias("record"),
    )
