"""Split files into lines and parse the lines into typed attempts."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.evaluation import once
from ridegauge.functions.numbers import (
    is_finite,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.ordering import number_rows
from ridegauge.sources.inputs import ATTEMPT_FIELDS, COORDINATES
from ridegauge.sources.landing import PREFIX, SUFFIX
from ridegauge.sources.scratch import materialize_with_metrics
from ridegauge.sources.topic import RECORD_ID, TOPIC

_PARSERS = {
    "string": lambda text: text,
    "double": parse_decimal,
    "bigint": parse_integer,
    "boolean": parse_boolean,
}


def filter_matcher_files(objects: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Filter bucket objects to attempt files by the prefix and suffix of their `object_key`."""
    return objects.filter(
        F.col("object_key").startswith(prefix) & F.col("object_key").endswith(SUFFIX)
    )


def limit_files(files: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` files in key order with a one-based `file_no`. A negative limit keeps all files.

    Only the keys are ranked. The last selected key is used as an upper bound when scanning file contents.
    """
    keys = files.select("object_key")
    if limit < 0:
        numbered = number_rows(keys, [], ["object_key"]).selectExpr(
            "object_key", "int(position + 1) AS file_no"
        )
        return join_aggregate(files, numbered, ["object_key"])
    selected_keys = keys.orderBy("object_key").limit(limit)
    numbered = selected_keys.withColumn(
        "file_no", F.row_number().over(Window.orderBy("object_key"))
    )
    numbered, metrics = materialize_with_metrics(numbered, last_key="max(object_key)")
    return files.filter(F.col("object_key") <= F.lit(metrics.last_key)).join(
        numbered, "object_key"
    )


def explode_file_lines(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode `file_text` into one row per line, with a one-based `line_no` and its `line_text`.

    Lines are split on LF and one trailing CR is stripped; the final LF is optional. An empty file produces
    no rows, or one row with null line columns if `keep_empty_files` is set.
    """
    other_columns = [name for name in files.columns if name != "file_text"]
    line_array = F.expr(
        f"CASE WHEN file_text != '' THEN split({_strip_trailing_char('file_text', 10)}, chr(10)) END"
    )
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    return files.select(
        *other_columns, explode(line_array).alias("_index", "_line")
    ).selectExpr(
        *other_columns,
        "_index + 1L AS line_no",
        f"{_strip_trailing_char('_line', 13)} AS line_text",
    )


def decode_lines(lines: DataFrame, text_column: str = "line_text") -> DataFrame:
    """Parse each line into the nine attempt fields and add a rejection `reason`, which is null for valid lines.

    A line has nine unquoted, comma-separated fields; trailing commas are ignored. The reason is the first
    failed check, in this order: no_payload, field_count, coordinate, flag, time.
    """
    tokenized = lines.withColumn(
        "_fields", F.expr(f"split(trim(TRAILING ',' FROM {text_column}), ',')")
    )
    fields = [
        _PARSERS[data_type](F.get("_fields", i)).alias(name)
        for i, (name, data_type) in enumerate(ATTEMPT_FIELDS.items())
    ]
    n_fields = F.size("_fields").alias("_n_fields")
    parsed = tokenized.select(
        *lines.columns, once(F.struct(n_fields, *fields)).alias("_parsed")
    )
    all_finite = reduce(and_, [is_finite(F.col(name)) for name in COORDINATES])
    reason = (
        F.when(F.col(text_column).isNull(), "no_payload")
        .when(F.col("_n_fields") != len(ATTEMPT_FIELDS), "field_count")
        .when(~all_finite.eqNullSafe(True), "coordinate")
        .when(F.col("is_match").isNull(), "flag")
        .when(F.col("computed_at").isNull(), "time")
    )
    return (
        parsed.select(*lines.columns, "_parsed.*")
        .withColumn("reason", reason)
        .drop("_n_fields")
    )


def filter_valid_lines(decoded: DataFrame) -> DataFrame:
    """Return the decoded lines that are valid attempts."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def invalid_lines(decoded: DataFrame) -> DataFrame:
    """Return the decoded lines that failed validation, with their rejection `reason`."""
    return decoded.filter(F.col("reason").isNotNull()).drop(*ATTEMPT_FIELDS)


def deduplicate_records(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Return the ID and `payload` of each record in `topic`, dropping duplicate deliveries."""
    return (
        records.filter(F.col("topic_name") == topic)
        .select(*RECORD_ID, "payload")
        .distinct()
    )


def _strip_trailing_char(text_column: str, code_point: int) -> str:
    return f"if(endswith({text_column}, chr({code_point})), left({text_column}, length({text_column}) - 1), {text_column})"
