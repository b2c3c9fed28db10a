"""SQL expressions for parsing CSV stored in a string column, one whole file per row.

Spark's CSV reader applies one header to all files and does not expose a record's cell count. Delivered files
each have their own header and may have ragged rows, so they are parsed with regular expressions in the JVM.
All quantifiers are possessive, so matching never backtracks or recurses, regardless of cell length.
"""

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z|\A\uFEFF){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def extract_records(csv_text: str) -> str:
    """Return SQL for the file's records, including the header. Skips a byte-order mark and empty lines."""
    return f"regexp_extract_all(coalesce({csv_text}, ''), r'{_RECORD_PATTERN}', 0)"


def extract_header(csv_text: str) -> str:
    """Return SQL for the file's first record, or null if it has none. The rest of the file is not scanned."""
    return f"regexp_substr({csv_text}, r'{_RECORD_PATTERN}')"


def _split_raw_cells(record: str) -> str:
    quote_aware_split = f"regexp_extract_all(concat({record}, ','), r'((?:{_QUOTED_PATTERN})?+[^,]*+),', 1)"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def count_cells(record: str) -> str:
    """Return SQL for the number of cells in a record."""
    return f"size({_split_raw_cells(record)})"


def cells(record: str) -> str:
    """Return SQL for a record's cell values. An empty cell is null if unquoted and an empty string if quoted."""
    is_quoted = """startswith(cell, '"') AND endswith(cell, '"') AND cell <> '"'"""
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    value = f"CASE WHEN {is_quoted} THEN {unquoted} WHEN cell <> '' THEN cell END"
    return f"transform({_split_raw_cells(record)}, cell -> {value})"
