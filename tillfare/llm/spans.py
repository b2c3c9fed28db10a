"""SQL builders for arrays of spans: structs with a ``start`` and an exclusive ``end``, as 0-based code point offsets."""

# The decoder strips one leading BOM. Prepending this one preserves a U+FEFF that is part of the text.
_BYTE_ORDER_MARK = "X'0000FEFF'"


def format_spans(spans: str) -> str:
    """Return SQL that formats spans with a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, _span -> concat_ws(':', _span.kind, _span.start, _span.end)), ',')"


def merge_spans(spans: str, start_field: str = "start", end_field: str = "end") -> str:
    """Return SQL that merges overlapping spans, in any order, into sorted, disjoint ``start`` and ``end`` ranges."""
    # Starts and ends can be sorted independently: a new range begins wherever a start is at or after the previous end.
    endpoints = f"struct(sort_array(({spans}).{start_field}) AS starts, sort_array(({spans}).{end_field}) AS ends)"
    starts = "filter(_edges.starts, (_at, _i) -> coalesce(_at >= get(_edges.ends, _i - 1), true))"
    ends = "filter(_edges.ends, (_at, _i) -> coalesce(_at <= get(_edges.starts, _i + 1), true))"
    ranges = f"zip_with({starts}, {ends}, (_start, _end) -> struct(_start AS start, _end AS end))"
    return f"transform(array({endpoints}), _edges -> {ranges})[0]"


def replace_disjoint(text: str, spans: str, replacement: str) -> str:
    """Return SQL that replaces each sorted, disjoint span of a text with the SQL string ``replacement``, in linear time.

    The text is sliced as UTF-32, because every UTF-8 slice would rescan the characters from the start. Invalid UTF-8
    bytes become U+FFFD, as they do during span detection.
    """
    inputs = (
        f"struct(encode(make_valid_utf8({text}), 'UTF-32') AS points, {spans} AS spans)"
    )
    gap_start = "coalesce(4 * get(_given.spans, _i - 1).end, 0)"
    gap_end = "coalesce(4 * get(_given.spans, _i).start, length(_given.points))"
    gap = f"decode({_BYTE_ORDER_MARK} || substring(_given.points, {gap_start} + 1, {gap_end} - {gap_start}), 'UTF-32')"
    gaps = f"transform(sequence(0, size(_given.spans)), _i -> {gap})"
    return f"IF({text} IS NULL, NULL, transform(array({inputs}), _given -> array_join({gaps}, {replacement}))[0])"


def redact_spans(text: str, spans: str, replacement: str = "'[REDACTED]'") -> str:
    """Return SQL that redacts the text covered by the spans, which may overlap. A text without spans is unchanged."""
    return f"IF(size({spans}) > 0, {replace_disjoint(text, merge_spans(spans), replacement)}, {text})"
