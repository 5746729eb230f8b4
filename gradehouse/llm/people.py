"""Detect personal names using context cues and a lookup table of given names.

A candidate *phrase* is a sequence of capitalised words, or a single one after a title or prefix
cue. It is classified as a name if it has a context cue: a title, a prefix such as "my name is", a
suffix such as "said", or a middle initial. Otherwise the name starts at the first known given name.
Known given names are the built-in ones, the caller's, and any that appear in the corpus between a
title and a family name.

Capitalisation carries no signal in all-caps text. There, only a label such as "NAME:" counts as a
cue, and longer phrases yield only known given names and the words immediately after them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    initcap,
    isnotnull,
    lag,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from gradehouse.llm.corpus import ROW_KEY, CheckpointManager, let_bind
from gradehouse.llm.entities import END, ENTITY_KEY, START
from gradehouse.llm.names import (
    FEMALE,
    NAME_PREFIX_CUES,
    MALE,
    NAME_STOPWORDS,
    NAME_PARTICLES,
    SCRIPTS,
    NAME_SUFFIX_CUES,
    TITLES,
    UNKNOWN,
)
from gradehouse.operators.salting import salted_join
from gradehouse.sources.tables import create_small_df


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_TITLES_BY_GENDER = {gender: titles.split() for gender, titles in TITLES.items()}
_TITLE_PATTERN = _regex_alternation(
    title for titles in _TITLES_BY_GENDER.values() for title in titles
)
_TITLE_SEQUENCE_PATTERN = rf"(?:{_TITLE_PATTERN}\.? )++"
_PREFIX_CUE_PATTERN = rf"(?iu:{_regex_alternation(NAME_PREFIX_CUES)})[:,]?\s{{1,2}}"

_CAPITALISED_PATTERN = (
    rf"(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)*+{END}"
)
_ALL_CAPS_PATTERN = rf"(?:\p{{Lu}}')?\p{{Lu}}{{2,}}+(?:-\p{{Lu}}{{2,}}+)*+{END}"
NAME_WORD_PATTERN = f"{START}(?:{_CAPITALISED_PATTERN}|{_ALL_CAPS_PATTERN})"

_NAME_LOOKAHEAD = f"(?!(?:{_TITLE_PATTERN}|(?i:{_regex_alternation(NAME_STOPWORDS.split())})){END}|{_PREFIX_CUE_PATTERN})"
_INITIAL_PATTERN = r"\p{Lu}\. ?"
_NAME_SEPARATOR_PATTERN = (
    f" (?:{_INITIAL_PATTERN}|{_regex_alternation(NAME_PARTICLES.split())} )*+"
)
_FIRST_WORD_PATTERN = f"{_NAME_LOOKAHEAD}(?:{_CAPITALISED_PATTERN}|{_ALL_CAPS_PATTERN})"
_FOLLOWING_WORDS_PATTERN = _regex_alternation(
    f"(?:{_NAME_SEPARATOR_PATTERN}{_NAME_LOOKAHEAD}{word})++"
    for word in (_CAPITALISED_PATTERN, _ALL_CAPS_PATTERN)
)
_SUFFIX_CUE_PATTERN = _regex_alternation(NAME_SUFFIX_CUES)
_ALL_CAPS_WORD_LIMIT = 4

# A match starts at an uppercase letter, and group 1 captures the preceding prefix cue. The first
# lookaround in each alternative is only an optimisation: it lets most words skip the long lists.
_NAME_PHRASE_PATTERN = (
    rf"(?=\p{{Lu}}){START}(?:"
    rf"(?:(?<=[\p{{L}}:,]\s{{1,2}})(?<={START}({_PREFIX_CUE_PATTERN}))(?:{_TITLE_SEQUENCE_PATTERN})?|{_TITLE_SEQUENCE_PATTERN})"
    rf"(?:{_INITIAL_PATTERN})*+{_FIRST_WORD_PATTERN}{_FOLLOWING_WORDS_PATTERN}?"
    rf"|(?=[\p{{L}}'-]{{2,99}}+{_NAME_SEPARATOR_PATTERN}\p{{Lu}}){_FIRST_WORD_PATTERN}{_FOLLOWING_WORDS_PATTERN}{_SUFFIX_CUE_PATTERN}?)"
)


def extract_name_phrases(text: Column) -> Column:
    """Extract the distinct candidate name phrases from a text, including their context cues."""

    def prepend_prefix_cues(matches: Column) -> Column:
        prefix_cues = regexp_extract_all(text, lit(_NAME_PHRASE_PATTERN), 1)
        phrases = zip_with(
            prefix_cues, matches, lambda prefix, match: concat(prefix, match)
        )
        return when(size(matches) > 0, array_distinct(phrases))

    return let_bind(
        regexp_extract_all(text, lit(_NAME_PHRASE_PATTERN), 0), prepend_prefix_cues
    )


def extract_name_parts(
    checkpoint: CheckpointManager, phrases: DataFrame, given_names: DataFrame | None
) -> DataFrame:
    """Return ``ROW_KEY`` and ``ENTITY_KEY`` per name part, from rows of ``ROW_KEY`` and ``match``.

    Each distinct phrase is classified once. ``value`` is normalised to title case.
    """
    phrases = phrases.withColumn("phrase", xxhash64("match"))
    phrase_counts = checkpoint(phrases.groupBy("phrase", "match").count())
    words = checkpoint(_words(phrase_counts))
    known_names = checkpoint(_resolve_given_names(words, given_names))
    tagged_words = salted_join(
        words, known_names, ["value"], "left", words.groupBy("value").count()
    )

    position = col("place")
    is_known = isnotnull("gender") & col("may_be_given")
    phrase_window = Window.partitionBy("phrase")
    first_known_position = F.min(when(is_known, position)).over(phrase_window)
    fallback_start = coalesce(first_known_position, when(col("is_vouched"), 0))
    with_start = tagged_words.withColumn(
        "start", when(col("is_introduced"), 0).otherwise(fallback_start)
    )
    is_given = is_known | (col("may_be_given") & (position == col("start")))
    gender = when(is_given, col("gender")).otherwise(
        _infer_family_name_gender(col("value"))
    )
    is_near_known = is_known | lag(is_known).over(phrase_window.orderBy("place"))
    is_name_part = (position >= col("start")) & (~col("is_shouting") | is_near_known)
    name_parts = (
        with_start.withColumn("is_taken", is_name_part)
        .filter("is_taken")
        .select(
            "phrase",
            when(is_given, "given_name").otherwise("family_name").alias("kind"),
            coalesce(gender, lit(UNKNOWN)).alias("gender"),
            "value",
        )
    )

    # Deduplicate so that all occurrences of a word in a document map to the same entity.
    mentions = salted_join(
        phrases.drop("match"),
        checkpoint(name_parts),
        ["phrase"],
        "inner",
        phrase_counts,
    )
    entity = F.min(struct(*ENTITY_KEY)).alias("entity")
    return mentions.groupBy(*ROW_KEY, "value").agg(entity).select(*ROW_KEY, "entity.*")


def _words(phrases: DataFrame) -> DataFrame:
    """Explode phrases into one row per word, with features derived from the phrase's context."""
    match = col("match")
    word_count = size("words")
    without_prefix = regexp_replace(match, f"^{_PREFIX_CUE_PATTERN}", "")
    words = regexp_extract_all(
        regexp_replace(without_prefix, f"^{_TITLE_SEQUENCE_PATTERN}", ""),
        lit(NAME_WORD_PATTERN),
        0,
    )
    title_genders = (
        when(without_prefix.rlike(rf"^{_regex_alternation(titles)}\.? "), gender)
        for gender, titles in _TITLES_BY_GENDER.items()
    )
    has_lowercase = match.rlike(r"\p{Ll}")
    features = phrases.select(
        "phrase",
        words.alias("words"),
        coalesce(*title_genders).alias("titled_as"),
        has_lowercase.alias("has_small_letters"),
        ((without_prefix != match) & (has_lowercase | match.contains(":"))).alias(
            "has_introduction"
        ),
        match.rlike(rf"\p{{Ll}} {_INITIAL_PATTERN}").alias("has_initial"),
        match.rlike(f"{_SUFFIX_CUE_PATTERN}$").alias("has_sequel"),
    )
    exploded = features.select(
        *features.drop("words").columns, word_count.alias("size"), posexplode("words")
    )
    has_title = isnotnull("titled_as")
    is_last = col("pos") == col("size") - 1
    return exploded.select(
        "phrase",
        col("pos").alias("place"),
        initcap("col").alias("value"),
        (~is_last | ((col("size") == 1) & ~has_title)).alias("may_be_given"),
        (has_title | (col("has_introduction") & (col("size") > 1))).alias(
            "is_introduced"
        ),
        (~col("has_small_letters") & (col("size") > _ALL_CAPS_WORD_LIMIT)).alias(
            "is_shouting"
        ),
        (col("has_initial") | col("has_sequel")).alias("is_vouched"),
        when((col("pos") == 0) & ~is_last, col("titled_as")).alias("taught_as"),
    )


def _resolve_given_names(words: DataFrame, given_names: DataFrame | None) -> DataFrame:
    """Return each given name's ``value`` and ``gender``. Precedence: caller, built-ins, corpus."""
    builtin_rows = [
        (name, 1, gender)
        for script in SCRIPTS
        for gender, names in script.given_names.items()
        for name in names.split()
    ]
    known_names = create_small_df(
        words.sparkSession, builtin_rows, ["value", "rank", "gender"]
    )
    known_names = known_names.union(words.select("value", lit(2), "taught_as").dropna())
    if given_names is not None:
        gender = when(col("gender").isin(FEMALE, MALE), col("gender")).otherwise(
            UNKNOWN
        )
        known_names = known_names.union(
            given_names.select(initcap("name"), lit(0), gender)
        )
    return known_names.groupBy("value").agg(
        F.min(struct("rank", "gender"))["gender"].alias("gender")
    )


def _infer_family_name_gender(word: Column) -> Column:
    """Infer a family name's gender only from its suffix, so that spouses share the same entity."""
    return coalesce(
        *(
            when(word.rlike(f"(?:{suffix})$"), gender)
            for script in SCRIPTS
            for gender, suffix in script.gendered_family.items()
        )
    )
