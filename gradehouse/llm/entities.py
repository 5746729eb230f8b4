"""Column expressions that detect PII in text: addresses, numbers and credentials.

A *mention* is a span of text. Its *entity* is identified by ``kind``, ``gender`` and canonical
``value``, so differently formatted mentions of an address or number resolve to the same entity.
Every pattern matches the full value, regardless of length, in linear time. For person names, see
:mod:`gradehouse.llm.people`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

from gradehouse.functions.records import any_of
from gradehouse.llm.names import UNKNOWN

ENTITY_KEY = ["kind", "gender", "value"]
NAME_KINDS = "given_name", "family_name"
DIGIT_KINDS = "account", "national_id", "card", "phone"

# Word boundaries ignore uncased letters, because uncased scripts often don't use spaces.
_CASED = r"[\p{LC}\p{N}]"
_UNCASED = r"[\p{Lo}\p{M}\p{N}]"
START, END = f"(?<!{_CASED})", f"(?!{_CASED})"

# The prefix that a surrogate number preserves: the country code (whose first digits determine its
# length) or the leading zeros, followed by one digit for the region or card network.
NUMBER_PREFIX_PATTERN = (
    r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0*)\d"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_NUMBER_PATTERNS_BY_KIND = {
    "ip_address": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "ipv6_address": (
        rf"(?=[a-fA-F:]{{0,38}}\d)"
        rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})"
    ),
    "account": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
        r"|(?:\(0\d{1,4}\)|0[1-9])(?:[ -]?\d){7,11}|0[1-9](?:\.\d\d){4}|1[3-9]\d(?:[ -]?\d{4}){2}"
    ),
}
_NUMBER_LOOKAHEAD = rf"(?=[\d+(]|[A-Z]{{2}}\d|{_HEXTET}:)(?<!\d\.)"
_NUMBER_PATTERN = rf"{_NUMBER_LOOKAHEAD}(?:{'|'.join(_NUMBER_PATTERNS_BY_KIND.values())}){END}(?!\.\d)"

_EMAIL_SEPARATOR_PATTERN = r"[._+'%-]"
_EMAIL_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}]{_EMAIL_SEPARATOR_PATTERN}{{1,2}})(?:{_CASED}++|(?<!{_UNCASED}){_UNCASED}++)"
    rf"(?:{_EMAIL_SEPARATOR_PATTERN}{{1,2}}+(?:{_CASED}++|{_UNCASED}++))*+{_EMAIL_SEPARATOR_PATTERN}{{0,2}}+"
    r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,127}(?:\p{LC}{2,}+|\p{Lo}{2,}+)"
)

# API key prefixes of some widely used services.
API_KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"

_TOKEN_PATTERN = r"[\w~+/-]++(?:\.[\w~+/-]++)*+=*+"
_AUTH_SCHEME_PATTERN = r"(?:[Bb]earer|Basic) "
_CREDENTIAL_LOOKAHEAD = (
    r"(?=[\w~+/.-]{8})(?=\p{Alpha}{20}|[\p{Alpha}/.-]{0,19}+[\d_+=])"
)
_API_KEY_PATTERN = rf"(?:{API_KEY_PREFIX_PATTERN}(?=[\w-]{{16}})|{_AUTH_SCHEME_PATTERN}{_CREDENTIAL_LOOKAHEAD}){_TOKEN_PATTERN}"

_ASSIGNMENT_OPERATOR_PATTERN = r"(?::=|=>|[=:])[ \t]*+"
_UNQUOTED_CHAR_PATTERN = r"""[^\s"'`,;]"""
# After a colon, an ordinary word followed by more text is treated as prose rather than a secret.
_PROSE_PATTERN = r":[ \t]*+\p{L}{1,19}+[.,;:!?)]?(?:[ \t]+\S|(?<!\p{L})(?!\S))"
_ASSIGNED_SECRET_PATTERN = (
    r"""(?<=(?i:token|secret|key|pass(?:word|wd|phrase)|pwd)["']? {0,4})"""
    rf"""(?!==|{_PROSE_PATTERN}){_ASSIGNMENT_OPERATOR_PATTERN}(?:"[^"\n]++(?=")|'[^'\n]++(?=')"""
    rf"|(?!(?:{_EMAIL_PATTERN}|{_NUMBER_PATTERN})[.)]?(?!{_UNQUOTED_CHAR_PATTERN})){_UNQUOTED_CHAR_PATTERN}+(?<![.)]))"
)
_URL_USER_PATTERN = r"://[^\s:/@]*+:"
_PRIVATE_KEY_HEADER_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+"
_PREFIXED_SECRET_PATTERN = rf"(?=[=:-])(?:{_URL_USER_PATTERN}[^\s/]+(?=@)|{_PRIVATE_KEY_HEADER_PATTERN}[\w+/=\s]++|{_ASSIGNED_SECRET_PATTERN})"

PII_PATTERN = f"{START}(?:{_EMAIL_PATTERN}|{_API_KEY_PATTERN}|{_NUMBER_PATTERN})|{_PREFIXED_SECRET_PATTERN}"


def extract_pii_matches(text: Column) -> Column:
    """Return the distinct ``PII_PATTERN`` matches in ``text``; may be null if there are none."""
    matches = array_distinct(regexp_extract_all(text, lit(PII_PATTERN), 0))
    # Cheap prefilter: every match contains a digit, one of these symbols or one of these prefixes.
    prefix_checks = map(
        text.contains, ["AKIA", "ASIA", "AIza", "eyJ", "earer ", "Basic "]
    )
    return when(any_of([text.rlike("[0-9@=:_-]"), *prefix_checks]), matches)


def classify_match(match: Column) -> dict[str, Column]:
    """Parse a ``PII_PATTERN`` match into its prefix (``lead``), ``mention``, kind and gender."""
    prefix = regexp_extract(
        match,
        f"""^(?:{_URL_USER_PATTERN}|{_ASSIGNMENT_OPERATOR_PATTERN}["']?|{_AUTH_SCHEME_PATTERN}|{_PRIVATE_KEY_HEADER_PATTERN})""",
        0,
    )
    mention = substr(match, length(prefix) + 1)
    kind = when(prefix != "", "credential").when(match.contains("@"), "email")
    for name, pattern in _NUMBER_PATTERNS_BY_KIND.items():
        kind = kind.when(match.rlike(f"^(?:{pattern})$"), name)
    kind = kind.otherwise("credential")
    return {"lead": prefix, "mention": mention, "kind": kind, "gender": lit(UNKNOWN)}


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical ``value``. Phone numbers get a country code where inferable."""
    digits = regexp_replace(mention, r"\(0\)|[^\d+]", "")
    return (
        when(kind == "phone", regexp_replace(digits, r"^1?([1-9]\d{9})$", "+1$1"))
        .when(kind.isin(*DIGIT_KINDS), digits)
        .when(kind.isin("email", "ipv6_address"), lower(mention))
        .otherwise(mention)
    )
