"""Expressions for parsing CSV text and casting its cells to Spark types.

Spark's CSV reader requires consistent headers and line endings, and cannot split a file with quoted
line breaks. These expressions parse all input files, whether stored on disk or as table rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    try_validate_utf8,
    when,
)

from wardflow.functions.values import sql_value

# Strings parsed as null. Matching is case-sensitive because "none" is a valid oxygen device.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on any input.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CELL_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_PLAIN_INTEGER_PATTERN = r"\A-?+\d++\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?+\d{1,99}+(?:\.\d++)?+\z"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte-order mark. Return null for invalid UTF-8."""
    return regexp_replace(try_validate_utf8(content.cast("string")), r"\A\x{FEFF}", "")


def extract_first_record(text: Column) -> Column:
    """Return the first non-empty record, or null if there is none."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def split_records(text: Column) -> Column:
    """Split text into non-empty records on LF or CRLF outside quoted fields."""
    return when(
        text.contains('"'), regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    ).otherwise(array_remove(split(text, r"\r?\n"), ""))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, making it multiline."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def field(text: Column) -> Column:
    """Format text as a CSV field, quoting and escaping it if needed."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def cells(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_CELL_PATTERN), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        field.rlike(rf"\A{_QUOTED_PATTERN}\z"), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)


def is_present_sql(cell: str) -> str:
    """Build a SQL predicate that is true unless the cell is null or a missing-value marker."""
    return f"{cell} NOT IN ({', '.join(map(sql_value, MISSING_MARKERS))})"


def cast_cell_sql(cell: str, dtype: str) -> str:
    """Build SQL that casts the cell to ``dtype``, returning null if it is missing or invalid.

    Numbers must be decimal, with an optional sign, exponent and surrounding spaces. A plain cast
    would also accept words, hexadecimal and type suffixes, and would reject ``3.0`` as an integer.
    """
    if dtype == "string":
        return f"CASE WHEN {is_present_sql(cell)} THEN {cell} END"
    plain_pattern = sql_value(
        _PLAIN_DECIMAL_PATTERN if dtype == "double" else _PLAIN_INTEGER_PATTERN
    )
    # Parse less common formats in a lambda, which Spark excludes from codegen. Inlining this for
    # every column would make the generated method too large for the JVM to optimise.
    fallback_sql = (
        f"transform(array({cell}), spelled -> {_cast_number_sql('spelled', dtype)})[0]"
    )
    return (
        f"CASE WHEN {cell} RLIKE {plain_pattern} THEN try_cast({cell} AS {dtype}) "
        f"WHEN {cell} IS NOT NULL THEN {fallback_sql} END"
    )


def _cast_number_sql(cell: str, dtype: str) -> str:
    is_number = f"{cell} RLIKE {sql_value(_NUMBER_PATTERN)}"
    as_double = f"try_cast({cell} AS double)"
    if dtype == "double":
        return f"CASE WHEN {is_number} AND abs({as_double}) < double('Infinity') THEN {as_double} END"
    rounded = f"if(abs({as_double}) < 1, 0, try_cast({cell} AS decimal(19, 0)))"
    is_integer = (
        f"{_significant_digits(cell)} = {_significant_digits(f'string({rounded})')}"
    )
    return f"CASE WHEN {is_number} AND {is_integer} THEN try_cast({rounded} AS {dtype}) END"


def _significant_digits(number: str) -> str:
    """Build SQL to extract significant digits, which rounding preserves only for integers."""
    return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"
