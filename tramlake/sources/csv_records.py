"""Read CSV records with quoted line breaks while keeping each file splittable across tasks.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. However,
each line either preserves that quote state, toggles it or resets it to a fixed value, and so does
each block of lines. A prefix scan over the few block summaries gives each block's initial state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    struct,
)

_UNCLOSED_FIELD_PATTERN = '"(?:[^"]|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}\z'
)
_BLOCK_WINDOW = "OVER (PARTITION BY file, block ORDER BY place)"


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)


def has_quoted_line_break(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether any record in the files spans multiple lines."""
    return (
        not spark.read.text(paths).filter(_ends_inside_quotes(col("value"))).isEmpty()
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their terminators and the final quote state for each initial state."""
    line = col("line")
    return (
        spark.read.text(paths, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            r"split(value || '\n', r'(?<=\r)(?!\n)') AS lines",
        )
        .selectExpr("file", "block", "serial", "posexplode(lines) AS (part, line)")
        .select(
            "file",
            "block",
            struct("serial", "part").alias("place"),
            line,
            _ends_inside_quotes(line).alias("from_outside"),
            _ends_inside_quotes(concat(lit('"'), line)).alias("from_inside"),
        )
    )


def _accumulate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Make the ``from_outside`` and ``from_inside`` transitions cumulative over ``window``."""
    reset_state_sql = "if(from_outside = from_inside, from_outside <> flipped, NULL)"
    end_states = {
        "from_outside": expr("coalesce(settled, false) <> flipped"),
        "from_inside": expr("coalesce(settled, true) <> flipped"),
    }
    return (
        transitions.selectExpr(
            "*", f"count_if(from_outside > from_inside) {window} % 2 = 1 AS flipped"
        )
        .selectExpr("*", f"last({reset_state_sql}) IGNORE NULLS {window} AS settled")
        .withColumns(end_states)
        .select(transitions.columns)
    )


def _merge_continuation_lines(
    lines: DataFrame, partition_keys: list[str], order_by: str
) -> DataFrame:
    """Append continuation lines to the preceding lines within each ``partition_keys`` group."""
    record_number_sql = f"count_if(opens) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {order_by}) AS number"
    return (
        lines.selectExpr("*", record_number_sql)
        .groupBy(*partition_keys, "number")
        .agg(
            expr(
                f"concat_ws('', sort_array(collect_list(({order_by}, line))).line) AS line"
            ),
            expr("min(place) AS place"),
            *(bool_or(flag).alias(flag) for flag in ("opens", "closes", "is_header")),
        )
        .drop("number")
    )


def read_data_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each raw ``record`` without its line terminator, skipping headers and blank lines."""
    lines = _accumulate_quote_state(_read_lines(spark, paths), _BLOCK_WINDOW)
    lines = lines.withColumn("has_text", col("line").rlike(r"[^\x00-\x20]"))
    file_window = "OVER (PARTITION BY file ORDER BY block)"
    block_summaries = lines.groupBy("file", "block").agg(
        expr("max_by(from_outside, place) AS from_outside"),
        expr("max_by(from_inside, place) AS from_inside"),
        expr("count_if(has_text) AS texts"),
    )
    block_start_states = _accumulate_quote_state(
        block_summaries, file_window
    ).selectExpr(
        "file",
        "block",
        f"lag(from_outside, 1, false) {file_window} AS starts_inside",
        f"sum(texts) {file_window} - texts AS texts_before",
    )
    ends_inside_sql = "if(starts_inside, from_inside, from_outside)"
    flagged_lines = lines.join(block_start_states, ["file", "block"]).selectExpr(
        "*",
        f"NOT coalesce(lag({ends_inside_sql}) {_BLOCK_WINDOW}, starts_inside) AS opens",
        f"NOT {ends_inside_sql} AS closes",
        f"texts_before + count_if(has_text) {_BLOCK_WINDOW} <= 1 AS is_header",
    )
    # Only fragments that cross a block boundary (at most two per block) are merged at file level.
    fragments = _merge_continuation_lines(flagged_lines, ["file", "block"], "place")
    fragments = fragments.withColumn(
        "whole_in", expr("if(opens AND closes, block, NULL)")
    )
    return (
        _merge_continuation_lines(fragments, ["file", "whole_in"], "block, place")
        .filter(~col("is_header") & col("line").rlike(r"[^\x00-\x20]"))
        .select(regexp_replace("line", r"(\r\n|\r|\n)\z", "").alias("record"))
    )
