"""Strict CSV line parsing: comma-delimited, optional double quotes, no whitespace trimming.

Spark's CSV reader is too permissive for a load that has to account for every line: it drops blank
lines, parses ``12d`` as a double, and only detects malformed values in the columns a query selects.
These expressions support codegen and validate a line the same way regardless of column pruning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTE_AND_BODY = '"(?:[^"]++|"")*+'
_COMMA_AND_FIELD = f",((?:{_QUOTE_AND_BODY})?+[^,]*+)"
_VALID_FIELD = f'(?:{_QUOTE_AND_BODY}"|(?!")[^,]*+)'
_VALID_LINE = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"

# Accepted format for each column type.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def split_fields(line_col: str) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote consumes the rest of the line."""
    return expr(f"""if(contains({line_col}, '"'),
               regexp_extract_all(',' || {line_col}, r'{_COMMA_AND_FIELD}', 1),
               split({line_col}, ',', -1))""")


def has_malformed_quotes(line_col: str) -> Column:
    """Check whether a quoted field is unclosed or has characters after its closing quote."""
    return col(line_col).contains('"') & ~col(line_col).rlike(_VALID_LINE)


def extract_field(fields_col: str, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is empty or missing."""
    field = f"get({fields_col}, {index})"
    return expr(f"""CASE WHEN {field} IN ('', '""') THEN NULL
                 WHEN startswith({field}, '"') AND endswith({field}, '"')
                 THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
                 ELSE {field} END""")


def cast_field(field_col: str, data_type: str) -> Column:
    """Cast a field to ``data_type``; null if malformed, out of range or an invalid timestamp."""
    if data_type == "string":
        return col(field_col)
    pattern = _TYPE_PATTERNS[data_type]
    return expr(
        rf"if({field_col} RLIKE r'\A{pattern}\z', try_cast({field_col} AS {data_type}), NULL)"
    )
