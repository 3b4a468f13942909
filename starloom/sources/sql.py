"""DuckDB SQL reference implementations of the CSV loads, used by the tests."""

from pyspark.sql.types import StructType

from starloom import schemas
from starloom.functions import sql

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_TYPE_PARSING_RULES = {
    schemas.TEXT: ("(?s).*", "VARCHAR"),
    schemas.INT: (r"[+-]?\d+", "INTEGER"),
    schemas.DOUBLE: (_NUMBER_PATTERN, "DOUBLE"),
    schemas.AMOUNT: (_NUMBER_PATTERN, "DECIMAL(10, 2)"),
    schemas.TIMESTAMP: (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMP"),
}


def _cast_expressions(schema: StructType) -> list[str]:
    indexed_rules = enumerate(
        (_TYPE_PARSING_RULES[field.dataType] for field in schema), start=1
    )
    return [
        f"CASE WHEN regexp_full_match(fields[{i}], '{pattern}') THEN TRY_CAST(fields[{i}] AS {sql_type}) END"
        for i, (pattern, sql_type) in indexed_rules
    ]


def _valid_record_predicate(schema: StructType) -> str:
    field_checks = (
        f"(fields[{i}] IS NULL OR {expr} IS NOT NULL)"
        for i, expr in enumerate(_cast_expressions(schema), start=1)
    )
    return " AND ".join([f"len(fields) = {len(schema)}", *field_checks])


def _select_list(schema: StructType) -> str:
    return ", ".join(
        f"{expr} AS {name}"
        for expr, name in zip(_cast_expressions(schema), schema.names)
    )


_FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
)"""
_VALIDITY_CASES_BY_LAYOUT = " ".join(
    f"WHEN '{name}' THEN {_valid_record_predicate(source.schema)}"
    for name, source in schemas.SOURCES.items()
)

PARSED_RECORDS = f"""
SELECT *, count(*) FILTER (NOT is_good) OVER (PARTITION BY layout, file_name) <= error_budget AS accepted
FROM (
    SELECT *, CASE layout WHEN 'reviews' THEN 1000 ELSE 100 END AS error_budget,
        CASE WHEN record_no <> 1 AND line <> '' THEN CASE layout {_VALIDITY_CASES_BY_LAYOUT} END END AS is_good
    FROM (SELECT *, regexp_replace(record_text, '\\r$', '') AS line, {_FIELDS} AS fields FROM csv_records)
    WHERE layout IN ({sql.format_string_list(schemas.SOURCES)})
)"""


def loaded_rows(layout: str, condition: str = "accepted") -> str:
    """Build a query for a layout's valid, typed records. Expects ``PARSED_RECORDS`` as a table named ``parsed``."""
    columns = _select_list(schemas.SOURCES[layout].schema)
    return f"SELECT {columns} FROM parsed WHERE layout = '{layout}' AND is_good AND {condition}"


CSV_TYPED_LOAD = f"WITH parsed AS ({PARSED_RECORDS}) {loaded_rows('items', 'true')}"

CSV_RAW_LANDING = rf"""
WITH parsed AS ({PARSED_RECORDS})
SELECT replace(COLUMNS(*), chr(13) || chr(10), chr(10)) AS "\0" FROM ({loaded_rows("reviews")})"""

CSV_ERROR_BUDGET = f"""
SELECT layout, file_name, count(*) FILTER (is_good) AS good_records, count(*) FILTER (NOT is_good) AS bad_records,
    error_budget, accepted, count(*) FILTER (is_good AND accepted) AS loaded_rows
FROM ({PARSED_RECORDS}) GROUP BY ALL"""
