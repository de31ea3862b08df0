"""Strict parsing of JSON Lines exports against the engagement schema.

Spark's JSON reader coerces types and ignores trailing content after the first value of a line. Fields
are therefore parsed as variants, which preserve their JSON type, and each line is wrapped in an array
followed by an end marker, which is the second element only if the line is exactly one JSON value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.text import is_blank
from watchthrough.schema import ENGAGEMENT

LOADED = "loaded"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# SQL templates that cast a variant of JSON type `kind` to each column type, or return null on a mismatch.
# A variant cannot distinguish an integer beyond 64 bits from a decimal, so its raw `token` is checked instead.
_CAST_TEMPLATES = {
    "string": r"""CASE WHEN {kind} = 'BIGINT' OR {kind} = 'STRING' AND NOT contains(CAST({value} AS STRING), marker)
        THEN CAST({value} AS STRING) WHEN {kind} != 'STRING' AND {token} RLIKE r'\A-?\d+\z' THEN {token} END""",
    "bigint": "CASE WHEN {kind} = 'BIGINT' THEN try_cast({value} AS BIGINT) END",
    "double": "CASE WHEN {kind} IN ('BIGINT', 'DOUBLE') OR {kind} LIKE 'DECIMAL%' THEN try_cast({value} AS DOUBLE) END",
    "boolean": "CASE WHEN {kind} = 'BOOLEAN' THEN try_cast({value} AS BOOLEAN) END",
    "date": r"""CASE WHEN {kind} = 'STRING' AND CAST({value} AS STRING) RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z'
        THEN try_cast(CAST({value} AS STRING) AS DATE) END""",
}

# Matches an unpaired UTF-16 surrogate escape and captures the text before it. Spark would silently decode it as '?'.
_LONE_SURROGATE = r"\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]).)*+)\\u[dD][89a-fA-F]\p{XDigit}{2}"


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding a ``status`` and the 22 engagement columns.

    The status is 'blank', 'malformed' (not exactly one JSON object), 'bad_type' (a field doesn't match its
    column type) or 'loaded'. Only loaded lines have values. Missing fields are null, unknown fields are
    ignored, and string columns also accept integers of any length. A string with a lone surrogate escape is
    invalid Unicode and counts as a type mismatch.
    """
    column_names = ENGAGEMENT.names
    marker = F.col("marker")
    marked_line = F.regexp_replace(
        "raw_line", _LONE_SURROGATE, F.concat(F.lit("$1 "), marker)
    )
    wrapped_line = F.concat(
        F.lit('{"items":['), marked_line, F.lit(',{"end":'), marker, F.lit("}]}")
    )
    raw_tokens = F.from_json(
        "raw_line",
        ", ".join(f"{name} string" for name in column_names),
        _STRICT_JSON_OPTIONS,
    )
    wrapper_schema = f"items array<struct<{', '.join(f'{name} variant' for name in column_names)}, end string>>, unreadable string"
    parse_exprs = {
        "parsed": F.from_json(wrapped_line, wrapper_schema, _STRICT_JSON_OPTIONS),
        "tokens": F.when(F.col("raw_line").rlike(r"\d{19}"), raw_tokens),
    }
    parsed_df = lines_df.withColumn(
        "marker", F.xxhash64("raw_line").cast("string")
    ).withColumns(parse_exprs)
    parsed_df = parsed_df.selectExpr(
        *lines_df.columns,
        "marker",
        "tokens",
        "get(parsed.items, 0) AS line",
        "size(parsed.items) = 2 AND get(parsed.items, 1).end = marker AS is_one_value",
        "parsed.unreadable IS NOT NULL AS is_partial",
    )
    json_types_df = parsed_df.selectExpr(
        "*",
        *(f"schema_of_variant(line.{name}) AS {name}_kind" for name in column_names),
    )
    typed_df = json_types_df.selectExpr("*", *map(_build_cast_sql, column_names))
    has_type_mismatch = F.expr(
        " OR ".join(
            f"({name}_kind != 'VOID' AND {name} IS NULL)" for name in column_names
        )
    )
    status = (
        F.when(F.col("raw_line").isNull() | is_blank("raw_line"), "blank")
        .when(F.expr("line IS NULL OR is_one_value IS NOT TRUE"), "malformed")
        .when(F.col("is_partial") | has_type_mismatch, "bad_type")
        .otherwise(LOADED)
    )
    return typed_df.withColumn("status", status).selectExpr(
        *lines_df.columns,
        "status",
        *(f"if(status = '{LOADED}', {name}, NULL) AS {name}" for name in column_names),
    )


def _build_cast_sql(name: str) -> str:
    template = _CAST_TEMPLATES[ENGAGEMENT[name].dataType.simpleString()]
    return (
        template.format(
            value=f"line.{name}", kind=f"{name}_kind", token=f"tokens.{name}"
        )
        + f" AS {name}"
    )
