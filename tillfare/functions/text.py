"""String predicates and normalisation. Trimming removes only outer ASCII spaces, not tabs or line breaks."""

from collections.abc import Iterable

from tillfare.functions.sql import any_of

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_TITLE_CASE_PATTERN = r"\p{Lu}\p{Ll}*+(?:[ &\x27,./-]++[\p{Lu}0-9][\p{Ll}0-9]*+)*+"


def full_match(text: str, pattern: str) -> str:
    """Check that the entire string matches a regex. Unlike ``$``, this does not allow a trailing line break."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def any_blank(texts: Iterable[str]) -> str:
    """Check whether any of the strings is blank."""
    return any_of(map(is_blank, texts))


def standard_id(text: str) -> str:
    """Normalise an identifier for comparison and storage by trimming and uppercasing it."""
    return f"upper(trim({text}))"


def title_case(text: str) -> str:
    """Capitalise each alphanumeric token: ``t-SHIRT`` becomes ``T-Shirt``.

    Spark's ``initcap`` only treats spaces as word boundaries. Most values are already in title case and skip the
    per-token rewrite, which costs several times as much as the regex check. Characters are never expanded, as
    ``ß`` and ``İ`` otherwise would be, so values stay within their column's length limit.
    """
    tokens = f"regexp_extract_all({text}, r'{_WORD_OR_SEPARATOR_PATTERN}', 0)"
    first_char = (
        "IF(length(upper(left(piece, 1))) = 1, upper(left(piece, 1)), left(piece, 1))"
    )
    capitalised = f"transform({tokens}, piece -> concat({first_char}, lower(replace(substr(piece, 2), 'İ', 'i'))))"
    return f"IF({full_match(text, _TITLE_CASE_PATTERN)}, {text}, array_join({capitalised}, ''))"


def fingerprint(texts: Iterable[str]) -> str:
    """Hash a row of non-null strings with SHA-256, truncated to 16 bytes.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    length_prefixed = ", ".join(
        f"string(octet_length({text})), {text}" for text in texts
    )
    return f"unhex(left(sha2(concat_ws(':', {length_prefixed}), 256), 32))"


def header_name(text: str) -> str:
    """Normalise a CSV header to a column name: `` Month/Year`` becomes ``month_year`` and ``%`` becomes ``percent``."""
    return f"replace(translate(lower(trim(coalesce({text}, ''))), ' /', '__'), '%', 'percent')"
