"""Shared CLI helpers: argparse types and report printing."""

from argparse import ArgumentTypeError

from pyspark.sql import DataFrame


def non_negative(text: str) -> int:
    """Parse a command-line argument as a non-negative integer."""
    if not text.isdecimal():
        raise ArgumentTypeError(f"{text!r} is not a whole number of 0 or more")
    return int(text)


def positive(text: str) -> int:
    """Parse a command-line argument as a positive integer."""
    if not text.isdecimal() or not int(text):
        raise ArgumentTypeError(f"{text!r} is not a whole number of 1 or more")
    return int(text)


def print_report(title: str, report: DataFrame) -> None:
    """Collect a small report to the driver and print it with borders and a header separator."""
    lines = sorted(report.collect())
    width = max(
        len(text)
        for text in (title, *(line for line_no, line in lines if line_no <= 0))
    )
    output_lines = ["=" * width, title, "=" * width]
    for line_no, line in lines:
        output_lines += [line, "-" * width] if line_no in (-1, 0) else [line]
    print(*output_lines, "=" * width, sep="\n", flush=True)
