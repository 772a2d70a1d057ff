"""Fixed-width text reports, as ``(line_no, line)`` DataFrames with the header on line 0."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    rpad,
    when,
    zeroifnull,
)

from fantally.functions.posts import UNKNOWN, country_or_default


class _ColumnSpec(NamedTuple):
    title: str
    width: int
    right_aligned: bool


# Column layouts for the word and mention reports.
_WORD_COLUMNS = (
    _ColumnSpec("RANK", 5, True),
    _ColumnSpec("WORD", 30, False),
    _ColumnSpec("COUNT", 8, True),
)
_MENTION_COLUMNS = (
    _ColumnSpec("RANK", 4, True),
    _ColumnSpec("TEAM", 18, False),
    _ColumnSpec("COUNTRY", 8, False),
    _ColumnSpec("MENTIONS", 10, True),
)
_COLUMN_SEPARATOR = "  "
_LINE_TOTAL_LABEL = "Total number of lines : "
_WORD_TOTAL_LABEL = "Total number of words : "
_NO_MENTIONS_MESSAGE = "(no mentions yet)"


def _format_row(specs: Sequence[_ColumnSpec], values: Sequence[Column]) -> Column:
    """Pad each value to its column width in code points, without truncating longer values."""
    padded = []
    for spec, value in zip(specs, values, strict=True):
        text = value.cast("string")
        pad = lpad if spec.right_aligned else rpad
        padded.append(pad(text, greatest(length(text), lit(spec.width)), " "))
    return concat_ws(_COLUMN_SEPARATOR, *padded).alias("line")


def _format_table(
    ranked: DataFrame, specs: Sequence[_ColumnSpec], values: Sequence[Column]
) -> DataFrame:
    header_line = _format_row(specs, [lit(spec.title) for spec in specs])
    header = ranked.sparkSession.range(0, 1, numPartitions=1).select("id", header_line)
    return header.union(ranked.select("rank", _format_row(specs, values))).toDF(
        "line_no", "line"
    )


def format_word_table(ranked_words: DataFrame) -> DataFrame:
    """Format ``(rank, word, occurrences)`` rows as a fixed-width table."""
    return _format_table(
        ranked_words, _WORD_COLUMNS, [col("rank"), col("word"), col("occurrences")]
    )


def format_word_count_report(summary: DataFrame) -> DataFrame:
    """Format a text summary: line and word totals on lines -2 and -1, then the top words."""
    is_word = col("measure") == "word"
    is_line_total = col("measure") == "total_lines"
    label = when(is_line_total, _LINE_TOTAL_LABEL).otherwise(_WORD_TOTAL_LABEL)
    totals = summary.filter(~is_word).select(
        when(is_line_total, -2).otherwise(-1),
        concat(label, col("amount").cast("string")),
    )
    words = summary.filter(is_word).withColumnRenamed("amount", "occurrences")
    return format_word_table(words).union(totals)


def format_mention_table(ranking: DataFrame) -> DataFrame:
    """Format ``(rank, team, country, mentions)`` rows as a table, with a placeholder if empty."""
    values = [
        col("rank"),
        coalesce("team", lit(UNKNOWN)),
        country_or_default("country"),
        format_number(zeroifnull("mentions"), 0),
    ]
    placeholder = (
        ranking.groupBy()
        .count()
        .filter("count = 0")
        .select(lit(1), lit(_NO_MENTIONS_MESSAGE))
    )
    return _format_table(ranking, _MENTION_COLUMNS, values).union(placeholder)
