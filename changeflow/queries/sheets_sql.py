"""DuckDB reference SQL for the ``sheets`` queries."""


def _cell_text(position: int) -> str:
    return f"nullif(cells[{position}], '')"


def _cast_if_matches(position: int, pattern: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(cells[{position}], ' *{pattern} *') "
        f"THEN TRY_CAST(trim(cells[{position}]) AS {sql_type}) END"
    )


def _cast_integer(position: int) -> str:
    return _cast_if_matches(position, r"[+-]?\d+", "BIGINT")


_NUMBER = _cast_if_matches(7, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")
_VALIDATED_COLUMN_POSITIONS = {
    "year": 1,
    "month": 2,
    "day": 3,
    "date": 4,
    "price": 7,
    "billed_on": 10,
}
_INVALID_COLUMNS = ", ".join(
    f"""CASE WHEN {_cell_text(position)} IS NOT NULL AND "{name}" IS NULL THEN '{name}' END"""
    for name, position in _VALIDATED_COLUMN_POSITIONS.items()
)
_TYPED_ROWS = f"""(
SELECT *, list_filter([{_INVALID_COLUMNS}], lambda name: name IS NOT NULL) AS bad_columns FROM (
    SELECT sheet, exported_at, row_no, cells,
           {_cast_integer(1)} AS "year", {_cast_integer(2)} AS "month", {_cast_integer(3)} AS "day",
           CASE WHEN {_cast_integer(4)} BETWEEN -693593 AND 2958465
                THEN DATE '1899-12-30' + CAST({_cast_integer(4)} AS INT) END AS "date",
           {_cell_text(5)} AS item, {_cell_text(6)} AS category,
           CASE WHEN isfinite({_NUMBER}) THEN {_NUMBER} END AS price,
           {_cell_text(8)} AS payment_method, {_cell_text(9)} AS notes, {_cast_integer(10)} AS billed_on
    FROM sheet_rows))"""

SHEET_RANGE_SCAN = """
SELECT sheet, exported_at, row_no, cells[1:10] AS cells
FROM sheet_rows WHERE row_no BETWEEN 2 AND 1000
"""

RAGGED_PAD = f"""
SELECT sheet, exported_at, row_no,
       CAST(max(len(cells)) OVER (PARTITION BY sheet, exported_at) AS INT) AS width,
       CAST(width - len(cells) AS INT) AS padded_cells,
       {", ".join(f"cells[{index + 1}] AS col_{index}" for index in range(10))}
FROM ({SHEET_RANGE_SCAN})
"""

SHEET_COERCE = f"SELECT * EXCLUDE (cells) FROM {_TYPED_ROWS} WHERE row_no >= 2"

REFUSED_CELLS = " UNION ALL ".join(
    f"""SELECT sheet, exported_at, row_no, '{name}' AS column_name, cells[{position}] AS cell
    FROM {_TYPED_ROWS} WHERE row_no BETWEEN 2 AND 1000 AND list_contains(bad_columns, '{name}')"""
    for name, position in _VALIDATED_COLUMN_POSITIONS.items()
)

SHEET_LOAD = f"""
WITH accepted AS (
    SELECT sheet, exported_at FROM {_TYPED_ROWS} GROUP BY sheet, exported_at
    HAVING NOT bool_or(row_no BETWEEN 2 AND 1000 AND len(bad_columns) > 0))
SELECT sheet, row_no, exported_at, * EXCLUDE (sheet, row_no, exported_at, cells, bad_columns)
FROM {_TYPED_ROWS} t
WHERE row_no BETWEEN 2 AND 1000
  AND exported_at = (SELECT max(a.exported_at) FROM accepted a WHERE a.sheet = t.sheet)
"""

EXPENSE_SUMMARY = f"""
SELECT CAST(date_trunc('month', "date") AS DATE) AS "month",
       nullif(lower(trim(category, ' ')), '') AS category,
       nullif(lower(trim(payment_method, ' ')), '') AS payment_method,
       count(*) AS entries, count(DISTINCT sheet) AS sheets,
       CAST(CAST(sum(CAST(trim(cells[7]) AS DECIMAL(38,15))) AS VARCHAR) AS DOUBLE) AS total_price
FROM {_TYPED_ROWS} t
WHERE row_no BETWEEN 2 AND 1000 AND "date" IS NOT NULL AND price IS NOT NULL
  AND exported_at = (SELECT max(s.exported_at) FROM sheet_rows s WHERE s.sheet = t.sheet)
GROUP BY 1, 2, 3
"""
