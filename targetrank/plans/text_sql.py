"""DuckDB SQL builders for string and numeric handling, shared by the ``*_sql`` modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(trimmed: str) -> str:
    """Parse a trimmed decimal string as a double, yielding null if it is invalid or not finite."""
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def parse_integer(trimmed: str) -> str:
    """Parse a trimmed string as an integer of up to 18 digits, yielding null if it is invalid."""
    return rf"if(regexp_full_match({trimmed}, '[+-]?\d{{1,18}}'), TRY_CAST({trimmed} AS BIGINT), NULL)"


def round_half_up(value: str, scale: int) -> str:
    """Cast a double to a decimal via its shortest string representation, then round half up."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 22), {scale})"


def clip(value: str) -> str:
    """Clip a value to the range [0, 1], preserving nulls."""
    return (
        f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 1 THEN 1 ELSE {value} END::DOUBLE"
    )


def select_sheet_records(sheet: str, *fields: str) -> str:
    """Build a subquery selecting ``row_id`` and the trimmed fields for the given sheet type."""
    normalized_header = f"list_transform(header, lambda name: lower({trim('name')}))"
    cell_exprs = [trim(f"cells[list_position(names, '{name}')]") for name in fields]
    select_list = ", ".join(
        f"nullif({expr}, '') AS {name}" for expr, name in zip(cell_exprs, fields)
    )
    return f"""(SELECT row_id, {select_list}
        FROM (SELECT *, {normalized_header} AS names FROM sheet_rows WHERE sheet = '{sheet}'))"""
