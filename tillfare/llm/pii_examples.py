"""A built-in synthetic PII training set, since annotated PII is hard to obtain and risky to store.

Each example is a synthetic value in a common format, or a non-PII hard negative, preceded by an optional context
phrase.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillfare.functions.sql import literal, quote_literals
from tillfare.llm.pii_candidates import passes_iban_check, passes_luhn

# Lists are stored as pipe-delimited strings.
_NEUTRAL_CONTEXTS = "|see|and then|it was|of the|here:|with|in a|that is|-"
_ENDINGS = " |. |, |\n|! "
_PHONE_CONTEXTS = "call|call me on|phone:|tel.|mobile|fax|my phone number is|Telefon|téléphone|teléfono"
_CARD_CONTEXTS = "card|credit card|card number|visa|mastercard|Karte|carte|tarjeta"
_BIRTH_DATE_CONTEXTS = (
    "born|born on|date of birth:|DOB|birthday|geboren am|né le|nacido el"
)
_COMMERCE_CONTEXTS = "order|order number|invoice|ISBN|serial|part no.|tracking|ticket|build|version|total"

# PII kind (empty for a hard negative), value formats and context phrases. In a format, # is a digit, ~ a letter,
# ^ a hex digit, ! a Luhn check digit and ?? the IBAN check digits.
TEMPLATES = (
    (
        "email",
        "~~~~~.~~~@~~~~~.com|~~~~ [at] ~~~~~~ [dot] org|~~~##(at)~~~~.net|~~ (at) ~~~ (dot) de",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "ip",
        "1#.1##.##.#|2001:db8::^^^^:^^|fe80::^^^^|^^^^:^^^^:^^^:^^^^:^^:^^^^:^^^^:^^^^",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "card",
        "4##############!|5### #### #### ###!|4###-####-####-###!|37## ###### ####!|34############!",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "card",
        "6###.####.####.###!|###############!",
        f"{_NEUTRAL_CONTEXTS}|{_CARD_CONTEXTS}",
    ),
    ("card", "#### #### #### ####|################", _CARD_CONTEXTS),
    (
        "phone",
        "+## ## #### ####|(###) ###-####|###-###-####|###.###.####|(0##) #### ####",
        f"{_NEUTRAL_CONTEXTS}|{_PHONE_CONTEXTS}",
    ),
    ("phone", "##########|0## ### ####|0### #######", _PHONE_CONTEXTS),
    ("national_id", "###-##-####", _NEUTRAL_CONTEXTS),
    (
        "national_id",
        "###-##-####|#########|### ## ####",
        "SSN|ssn:|social security number|taxpayer id",
    ),
    (
        "iban",
        "DE?? #### #### #### #### ##|GB??WEST##############|FR?? #### #### #### #### #### ###",
        _NEUTRAL_CONTEXTS,
    ),
    ("birth_date", "19##-0#-1#|1#.0#.19##|#/2#/19##", _BIRTH_DATE_CONTEXTS),
    (
        "",
        "19##-0#-1#|1#.0#.20##|#/2#/20##|#.#.##|1#:3#:0#|^^:^^:^^|3##.9##.#.####|+# ###",
        f"{_NEUTRAL_CONTEXTS}|{_COMMERCE_CONTEXTS}",
    ),
    (
        "",
        "########|#########|##########|############|978##########|################",
        f"{_NEUTRAL_CONTEXTS}|{_COMMERCE_CONTEXTS}",
    ),
    (
        "",
        "#### #### #### ####|## ### ###|19## 20## 20##|0.##########|AB##CDEF############",
        f"{_NEUTRAL_CONTEXTS}|{_COMMERCE_CONTEXTS}",
    ),
    (
        "",
        f"{'^' * 40}|~~-###-###-####-~|~###############~|{'#' * 24}",
        _NEUTRAL_CONTEXTS,
    ),
    ("", "###-###-####|###-##-####", _COMMERCE_CONTEXTS),
)


def _array_sql(entries: str) -> str:
    return f"array({quote_literals(entries.split('|'))})"


def _pick_by_hash(choices: str, salt: str) -> str:
    return f"{choices}[int(pmod(xxhash64(id, {salt}), size({choices})))]"


def _fill_check_digits(
    placeholder: str, checksum_predicate: Callable[[str], str]
) -> str:
    """Return SQL that replaces ``placeholder`` with the digits that make the value's checksum valid."""
    check_digits = f"sequence(0, {10 ** len(placeholder) - 1})"
    candidates = f"transform({check_digits}, n -> replace(value, '{placeholder}', lpad(string(n), {len(placeholder)}, '0')))"
    return f"IF(contains(value, '{placeholder}'), filter({candidates}, tried -> {checksum_predicate('tried')})[0], NULL)"


def generate_template_examples(spark: SparkSession, count: int = 3_000) -> DataFrame:
    """Deterministically generate ``count`` annotated texts with columns ``doc_id``, ``text`` and ``spans``."""
    templates = ", ".join(
        f"struct({literal(kind)} AS kind, {_array_sql(formats)} AS shapes, {_array_sql(contexts)} AS phrases)"
        for kind, formats, contexts in TEMPLATES
    )
    alphabets = {
        "#": "0123456789",
        "~": "abcdefghijklmnopqrstuvwxyz",
        "^": "0123456789abcdef",
    }
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN {_pick_by_hash(f'array({quote_literals(chars)})', 'i')}"
        for placeholder, chars in alphabets.items()
    )
    # Surround every kind of example with neutral words so that the model does not learn them as cues.
    neutral_contexts = _array_sql(_NEUTRAL_CONTEXTS)
    endings = _array_sql(_ENDINGS)
    templates_df = spark.range(count, numPartitions=1).selectExpr(
        "id", f"inline(array({_pick_by_hash(f'array({templates})', '-1')}))"
    )
    filled_df = templates_df.selectExpr(
        "id",
        "kind",
        f"ltrim(concat_ws(' ', {_pick_by_hash(neutral_contexts, '-5')}, {_pick_by_hash('phrases', '-2')}, '')) AS phrase",
        f"array_join(transform(split({_pick_by_hash('shapes', '-3')}, ''), (c, i) -> CASE c {when_clauses} ELSE c END), '') AS value",
    )
    valid_value = f"coalesce({_fill_check_digits('!', passes_luhn)}, {_fill_check_digits('??', passes_iban_check)}, value)"
    valid_df = filled_df.selectExpr("id", "kind", "phrase", f"{valid_value} AS value")
    return valid_df.selectExpr(
        "id AS doc_id",
        f"phrase || value || {_pick_by_hash(endings, '-4')} || {_pick_by_hash(neutral_contexts, '-6')} AS text",
        "IF(kind = '', array(), array(struct(length(phrase) AS start, length(phrase || value) AS end, kind))) AS spans",
    )
