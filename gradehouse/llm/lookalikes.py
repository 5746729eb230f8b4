"""Column expressions that generate realistic surrogate values for entities.

All randomness derives from a ``seed`` column. Early attempts preserve the exact format. Later ones
produce longer values, so an unused surrogate can be found even if the format allows few values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sequence,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from gradehouse.llm.corpus import let_bind
from gradehouse.llm.entities import DIGIT_KINDS, NAME_KINDS, NUMBER_PREFIX_PATTERN
from gradehouse.llm.names import LATIN, OTHER_SCRIPT_LETTERS, SCRIPTS, Script

_FORMAT_ATTEMPTS = 8
_DIGITS = "0123456789"

# Regex character classes mapped to their replacement alphabets. The first match wins.
_NUMBER_ALPHABETS = {r"\d": _DIGITS, "[a-f]": "abcdef"}
_TEXT_ALPHABETS = {
    r"\p{N}": _DIGITS,
    **{f"[{script.vowels}{script.rare_vowels}]": script.vowels for script in SCRIPTS},
    **{rf"\p{{Is{script.name}}}": script.consonants for script in SCRIPTS},
    **{rf"\p{{Is{name}}}": letters for name, letters in OTHER_SCRIPT_LETTERS.items()},
    r"\p{L}": LATIN.consonants,
}


def generate_surrogate(
    kind: Column, gender: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a canonical surrogate with the same kind, gender, script and format as ``value``."""
    extra_length = greatest(attempt - _FORMAT_ATTEMPTS + 1, lit(0))
    padded = concat(value, repeat(lit("0"), extra_length))
    digits = _randomize_characters(padded, seed, _NUMBER_ALPHABETS)
    number = overlay(digits, regexp_extract(value, NUMBER_PREFIX_PATTERN, 0), 1)
    return (
        when(kind.isin(*NAME_KINDS), _name(kind, gender, value, seed, attempt))
        .when(kind == "email", _generate_email(value, seed, extra_length))
        .when(kind == "ip_address", _generate_ip_address(value, seed, extra_length))
        .when(
            kind == "card",
            let_bind(number, lambda candidate: _match_luhn_validity(value, candidate)),
        )
        .when(kind.isin(*DIGIT_KINDS), number)
        .when(value.rlike(r"^[\p{XDigit}:]+$"), digits)
        .otherwise(_randomize_characters(padded, seed, _TEXT_ALPHABETS))
    )


def format_like_mention(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format ``surrogate`` with the country code, separators and case of a mention of ``value``."""

    def replace_digit(char: Column, index: Column) -> Column:
        remaining_digits = regexp_count(substr(mention, index + 1), lit(r"\d"))
        position = length(value) - remaining_digits + 1
        replacement = surrogate.substr(position, lit(1))
        is_after_prefix = position > length(
            regexp_extract(value, NUMBER_PREFIX_PATTERN, 0)
        )
        return when(char.between("0", "9") & is_after_prefix, replacement).otherwise(
            char
        )

    def apply_mention_case(char: Column, index: Column) -> Column:
        return _match_case(mention.substr(index + 1, lit(1)), char)

    number = concat(
        _map_characters(mention, replace_digit), substr(surrogate, length(value) + 1)
    )
    return (
        when(mention == value, surrogate)
        .when(kind.isin(*DIGIT_KINDS), number)
        .otherwise(_map_characters(surrogate, apply_mention_case))
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _match_case(reference: Column, char: Column) -> Column:
    return when(reference != lower(reference), upper(char)).otherwise(char)


def _random_index(seed: Column, index: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, index), lit(num_choices)).cast("int")


def _random_letter(letters: Column, seed: Column, index: Column) -> Column:
    return letters.substr(_random_index(seed, index, length(letters)) + 1, lit(1))


def _randomize_characters(
    text: Column, seed: Column, alphabets: Mapping[str, str]
) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        matches = (
            when(char.rlike(f"(?iu){pattern}"), letters)
            for pattern, letters in alphabets.items()
        )
        replacement = let_bind(
            coalesce(*matches, char),
            lambda letters: _random_letter(letters, seed, index),
        )
        return _match_case(char, replacement)

    return _map_characters(text, replace_char)


def _generate_email(value: Column, seed: Column, extra_length: Column) -> Column:
    tld_pattern = r"\.[^.]*$"
    padded_separator = concat(repeat(lit("0"), extra_length), lit("@"))
    without_tld = replace(
        regexp_replace(value, tld_pattern, ""), lit("@"), padded_separator
    )
    return concat(
        _randomize_characters(without_tld, seed, _TEXT_ALPHABETS),
        regexp_extract(value, tld_pattern, 0),
    )


def _generate_ip_address(value: Column, seed: Column, extra_length: Column) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        width = when(extra_length > 0, 0).otherwise(length(octet))
        low = lit([0, 0, 10, 100])[width]
        high = lit([256, 10, 100, 256])[width]
        return (low + _random_index(seed, index, high - low)).cast("string")

    return array_join(transform(split(value, r"\."), randomize_octet), ".")


def _luhn_sum(number: Column) -> Column:
    def digit_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, _DIGITS, "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digit_values = transform(split(reverse(number), ""), digit_value)
    return aggregate(digit_values, lit(0), lambda acc, x: acc + x)


def _match_luhn_validity(original: Column, number: Column) -> Column:
    """Set the check digit so ``number`` passes the Luhn check if and only if ``original`` does."""
    payload = left(number, length(number) - 1)
    check_digit = pmod(
        _luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _name(
    kind: Column, gender: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Pick a common given name on early attempts, else join random syllables and a gender suffix."""
    is_given_name = kind == "given_name"

    def select_by_gender(choices: Mapping[str, str]) -> Column:
        return coalesce(
            *(when(gender == key, choice) for key, choice in choices.items())
        )

    def generate_for_script(script: Script) -> Column:
        def stem_letter(index: Column) -> Column:
            letters = when(index % 2 == 1, script.vowels).otherwise(script.consonants)
            return _random_letter(letters, seed, index)

        indices = sequence(lit(0), 4 + 2 * floor(attempt / 4))
        stem = initcap(array_join(transform(indices, stem_letter), ""))
        suffix = when(is_given_name, select_by_gender(script.given_endings))
        synthetic_name = concat(
            stem, suffix.otherwise(select_by_gender(script.family_endings))
        )
        name_pool = split(select_by_gender(script.given_names), r"\s+")
        common_name = get(name_pool, _random_index(seed, lit(0), array_size(name_pool)))
        return coalesce(
            when(is_given_name & (attempt < 2), common_name), synthetic_name
        )

    non_latin_names = (
        when(value.rlike(rf"^\p{{Is{script.name}}}"), generate_for_script(script))
        for script in SCRIPTS
        if script is not LATIN
    )
    return coalesce(*non_latin_names, generate_for_script(LATIN))
