"""Spans that might be personal data, with features of their format and context. Plain SQL throughout.

The generators aim at recall and overlap freely. Their patterns never backtrack far, so a text takes linear time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillfare.functions.sql import literal, quote_literals, alias_expressions, quoted


def _extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def passes_luhn(value: str) -> str:
    """SQL that tells whether a string has 13 to 19 digits with the check digit of payment cards."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(_d)]"
    from_the_right = f"reverse(regexp_extract_all({value}, '[0-9]', 0))"
    terms = (
        f"transform({from_the_right}, (_d, _i) -> IF(_i % 2 = 1, {doubled}, int(_d)))"
    )
    total = f"aggregate({terms}, 0, (_sum, _n) -> _sum + _n)"
    return f"(length({_extract_digits(value)}) BETWEEN 13 AND 19 AND {total} % 10 = 0)"


def passes_iban_check(value: str) -> str:
    """SQL that tells whether a string leaves the remainder 1 modulo 97 that international account numbers do."""
    symbols = (
        f"regexp_extract_all(substring({value}, 5) || left({value}, 4), '[0-9A-Z]', 0)"
    )
    return f"aggregate({symbols}, 0, (_rest, _s) -> (_rest * IF(_s < 'A', 10, 100) + int(conv(_s, 36, 10))) % 97) = 1"


@dataclass(frozen=True)
class CandidateGenerator:
    """A pattern that proposes spans of a kind. A match whose ``value`` satisfies ``certain`` needs no model."""

    kind: str
    pattern: str
    certain: str = "false"
    trigger: str = ""


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# The customary shapes of each kind: first the strict ones with their checks, then looser and national forms.
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        trigger="@",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"forall(split(value, '\\.'), p -> try_cast(p AS double) <= 255)",
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9]){12,}+", "digits >= 16 AND luhn = 1"
    ),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", "digits BETWEEN 8 AND 15"),
    CandidateGenerator(
        "email",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        trigger=r"(?i)[\[(]at[\])]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}",
        trigger=":",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    ),
    CandidateGenerator(
        "birth_date", r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])"
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
# No generator can match in a text that lacks all of these.
_PREFILTER_PATTERN = r"[0-9@:]|[\[(][aA][tT][\])]"

FORMAT_FEATURES = {
    **{
        f"generator_{number}": f"int(generator = {number})"
        for number in range(len(GENERATORS))
    },
    "characters": "length(value)",
    "digits": f"length({_extract_digits('value')})",
    "letters": "regexp_count(value, '[A-Za-z]')",
    "groups": "regexp_count(value, '[A-Za-z0-9]+')",
    "separator_kinds": "size(array_distinct(regexp_extract_all(value, '[^A-Za-z0-9]', 0)))",
    "first_character": "ascii(value)",
    "first_group": "length(regexp_extract(value, '[A-Za-z0-9]+', 0))",
    "has_dots": "int(contains(value, '.'))",
    "luhn": f"int({passes_luhn('value')})",
    "iban_check": f"IF(kind = 'iban', int({passes_iban_check('value')}), 0)",
    "inside_token": r"int(before RLIKE '[\\p{L}\\p{N}][-_/.]?\\z' OR after RLIKE '\\A[-_/.]?[\\p{L}\\p{N}]')",
}
# The three words before a span and the one after it, each marked with the span's kind.
CONTEXT_WORDS = r"""transform(
    slice(reverse(regexp_extract_all(lower(before), '\\p{L}+', 0)), 1, 3)
        || slice(regexp_extract_all(lower(after), '\\p{L}+', 0), 1, 1),
    word -> kind || ' ' || word)"""
_CONTEXT_CHARS = 40


def _matches_sql(number: int, generator: CandidateGenerator) -> str:
    """SQL for a generator's matches. The text is cut at them once, as looking up each one would take quadratic time."""
    pattern = literal(generator.pattern)
    values = f"regexp_extract_all(text, {pattern}, 0)"
    if generator.trigger:
        values = f"IF(text RLIKE {literal(generator.trigger)}, {values}, array())"
    match = f"""struct({number} AS generator, i AS place, found AS value, length(gaps[i]) AS gap,
        right(gaps[i], {_CONTEXT_CHARS}) AS before, left(gaps[i + 1], {_CONTEXT_CHARS}) AS after)"""
    return f"""transform(array({values}), matches ->
        transform(array(IF(size(matches) > 0, split(text, {pattern}), NULL)), gaps ->
            transform(matches, (found, i) -> {match}))[0])[0]"""


def find_candidates(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return every generator's leftmost, non-overlapping matches in every text.

    A row has the document's ``id`` and ``text_hash``, the ``kind``, ``start`` and ``end`` in code points, whether it is
    ``certain``, the ``FORMAT_FEATURES`` and the ``context`` words. Only these short rows are shuffled, by document.
    """
    texts = documents.selectExpr(
        f"{quoted(id_col)} AS id", f"string({quoted(text_col)}) AS text"
    )
    texts = texts.filter(f"text RLIKE {literal(_PREFILTER_PATTERN)}")
    matches = " || ".join(
        _matches_sql(number, generator) for number, generator in enumerate(GENERATORS)
    )
    found = texts.selectExpr(
        "id", "xxhash64(text) AS text_hash", "make_valid_utf8(text) AS text"
    )
    found = found.selectExpr("id", "text_hash", f"inline_outer({matches})").filter(
        "value IS NOT NULL"
    )
    end = "int(sum(gap + length(value)) OVER (PARTITION BY id, text_hash, generator ORDER BY place))"
    kind = f"array({quote_literals(generator.kind for generator in GENERATORS)})[generator]"
    placed = (
        found.repartition("id", "text_hash")
        .distinct()
        .selectExpr("*", f"{kind} AS kind", f"{end} AS end")
    )
    certain = " ".join(
        f"WHEN {number} THEN {generator.certain}"
        for number, generator in enumerate(GENERATORS)
    )
    return placed.selectExpr("*", *alias_expressions(FORMAT_FEATURES)).selectExpr(
        "id",
        "text_hash",
        "kind",
        "end - characters AS start",
        "end",
        f"CASE generator {certain} END AS certain",
        *FORMAT_FEATURES,
        f"{CONTEXT_WORDS} AS context",
    )
