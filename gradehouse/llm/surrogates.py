"""Pseudonymize personal data (PII) by replacing it with realistic surrogates.

Entities map one-to-one to surrogates across the corpus, and no surrogate equals a detected value.
Collision checks run on distinct entities, so an address that appears in every document adds only
one row to them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    initcap,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gradehouse.llm.corpus import (
    ROW_KEY,
    CheckpointManager,
    let_bind,
    wrap_rows,
    sparse_left_join,
    row_key,
)
from gradehouse.llm.entities import (
    ENTITY_KEY,
    NAME_KINDS,
    PII_PATTERN,
    canonicalize_mention,
    classify_match,
    extract_pii_matches,
)
from gradehouse.llm.lookalikes import generate_surrogate, format_like_mention
from gradehouse.llm.people import (
    NAME_WORD_PATTERN,
    extract_name_parts,
    extract_name_phrases,
)
from gradehouse.operators.salting import salted_join

# Matches every token an edit can apply to. All texts share it, however many names they contain.
_TOKEN_PATTERN = f"{PII_PATTERN}|{NAME_WORD_PATTERN}"

_MAX_PASSES = 24
_ATTEMPTS_PER_PASS = 4


def replace_personal_data(
    docs: DataFrame, key: str | None = None, given_names: DataFrame | None = None
) -> DataFrame:
    """Replace all detected PII in the ``text`` column with surrogates.

    Covers email and IP addresses; phone, card, account and social security numbers; credentials;
    and names detected by :mod:`gradehouse.llm.people`, using the ``name`` and ``gender`` columns
    of ``given_names`` if provided. Each word of a detected name is replaced throughout that text,
    but initials are kept. All rows are preserved, including duplicates and rows with a null id.
    Null texts and texts without PII are unchanged. Runtime is roughly linear in text length,
    regardless of content.

    Surrogate generation is seeded by ``key``, which is visible in query plans. If omitted, the key
    is derived from all detected values, so reruns are deterministic and recovering the key
    requires knowing all of those values.
    """
    row = col("row").withField("text", _apply_edits())
    return _with_edits(docs, key, given_names).select(row.alias("row")).select("row.*")


def surrogate_report(
    docs: DataFrame, key: str | None = None, given_names: DataFrame | None = None
) -> DataFrame:
    """Like :func:`replace_personal_data`, but return only ``doc_id``, ``text`` and ``replaced``.

    ``replaced`` lists the ``kind`` and ``surrogate`` of each mention in order. It does not include
    the original values.
    """
    replaced = transform(
        array_compact("edits"), lambda edit: edit.dropFields("token", "lead")
    )
    return _with_edits(docs.select("doc_id", "text"), key, given_names).select(
        "row.doc_id",
        _apply_edits().alias("text"),
        coalesce(replaced, array()).alias("replaced"),
    )


def _with_edits(
    docs: DataFrame, key: str | None, given_names: DataFrame | None
) -> DataFrame:
    """Wrap documents in a ``row`` struct, adding aligned ``tokens`` and ``edits`` to those with PII."""
    text = col("text")
    match = col("match")
    kind = col("kind")
    match_arrays = array(extract_pii_matches(text), extract_name_phrases(text))
    with CheckpointManager(docs.sparkSession) as checkpoint:
        matches = docs.select(*row_key(), "text").select(
            *ROW_KEY, posexplode(match_arrays)
        )
        matches = checkpoint(
            matches.select(*ROW_KEY, "pos", explode("col").alias("match"))
        )
        pii_matches, name_phrases = (
            matches.filter(col("pos") == i).drop("pos") for i in (0, 1)
        )
        pii_matches = checkpoint(pii_matches.withColumns(classify_match(match)))
        mentions = pii_matches.withColumn(
            "value", canonicalize_mention(col("mention"), kind)
        )
        if not name_phrases.isEmpty():
            mention_cols = {
                "lead": lit(""),
                **dict.fromkeys(["match", "mention"], col("value")),
            }
            names = checkpoint(
                extract_name_parts(checkpoint, name_phrases, given_names)
            ).withColumns(mention_cols)
            mentions = mentions.unionByName(names)

        entities = checkpoint(mentions.groupBy(*ENTITY_KEY).count())
        surrogates = _assign_surrogates(
            checkpoint, entities.drop("count"), key or _derive_key(entities)
        )
        formatted = format_like_mention(
            col("mention"), kind, col("value"), col("surrogate")
        )
        token_hash = _normalized_token_hash(match).alias("token")
        edit = struct(token_hash, "lead", kind, formatted.alias("surrogate"))
        edits = salted_join(
            mentions, surrogates, ENTITY_KEY, "inner", entities
        ).groupBy(*ROW_KEY)
        edits = checkpoint.keep(
            edits.agg(collect_set(edit).alias("edits")), "surrogates"
        )

    tokens = when(
        isnotnull("edits"), regexp_extract_all("row.text", lit(_TOKEN_PATTERN), 0)
    )
    joined = sparse_left_join(wrap_rows(docs), edits).withColumn("tokens", tokens)
    return joined.withColumn("edits", _lookup_edits(col("tokens"), col("edits")))


def _derive_key(entities: DataFrame) -> str:
    key_parts = (bit_xor(xxhash64(lit(salt), *ENTITY_KEY)) for salt in range(4))
    return ":".join(map(str, entities.agg(*key_parts).first()))


def _assign_surrogates(
    checkpoint: CheckpointManager, entities: DataFrame, key: str
) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity, retrying collisions in the next pass."""
    seed = sha2(
        concat_ws("\0", lit(key), *ENTITY_KEY, col("attempt").cast("string")), 256
    )
    candidate = generate_surrogate(*map(col, [*ENTITY_KEY, "seed", "attempt"])).alias(
        "surrogate"
    )
    reserved = entities.select(col("value").alias("surrogate"))
    pending = entities
    assignments = []
    attempts = range(1)
    for _ in range(_MAX_PASSES):
        attempts_df = pending.withColumn("attempt", explode(lit(list(attempts))))
        candidates = checkpoint(
            attempts_df.withColumn("seed", seed).select(
                *ENTITY_KEY, "attempt", candidate
            )
        )
        accepted = checkpoint(
            candidates.groupBy("surrogate")
            .agg(F.min(struct("attempt", *ENTITY_KEY)).alias("first"))
            .join(reserved, "surrogate", "left_anti")
            .select("first.*", "surrogate")
            .groupBy(*ENTITY_KEY)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
        )
        assignments.append(accepted)
        pending = checkpoint(pending.join(accepted, ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(accepted.select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_PASS)
    raise RuntimeError(
        "The corpus holds so many values of one kind that none is left to use."
    )


def _normalized_token_hash(token: Column) -> Column:
    """Hash a token, ignoring case if it is a plain word."""
    return xxhash64(
        when(token.rlike(r"^[\p{L}\p{M}'-]+$"), initcap(token)).otherwise(token)
    )


def _lookup_edits(tokens: Column, edits: Column) -> Column:
    """Return the edit for each token, or null if it has none.

    Sort-merges the two arrays, because a map lookup would cost a linear scan per token.
    """

    def index_keys(keys: Column, encode_index: Callable[[Column], Column]) -> Column:
        return transform(
            keys, lambda key, i: struct(key.alias("key"), encode_index(i).alias("at"))
        )

    def attach_run_heads(merged: Column) -> Column:
        def expand_run(start: Column, stop: Column) -> Column:
            indices = F.slice(merged, start + 1, stop - start)["at"]
            head = merged[start]["at"]
            return transform(
                indices, lambda i: struct(i.alias("at"), head.alias("head"))
            )

        def is_run_boundary(i: Column) -> Column:
            return ~get(merged, i - 1)["key"].eqNullSafe(get(merged, i)["key"])

        starts = F.filter(sequence(lit(0), size(merged) - 1), is_run_boundary)
        stops = F.filter(sequence(lit(1), size(merged)), is_run_boundary)
        return flatten(zip_with(starts, stops, expand_run))

    # Edits get negative indices so that each one sorts ahead of the tokens with the same key.
    token_entries = index_keys(transform(tokens, _normalized_token_hash), lambda i: i)
    merged = sort_array(
        concat(token_entries, index_keys(edits["token"], lambda i: -1 - i))
    )
    token_heads = F.filter(
        sort_array(let_bind(merged, attach_run_heads)), lambda entry: entry["at"] >= 0
    )
    token_edits = transform(token_heads["head"], lambda head: get(edits, -1 - head))
    return when(edits.isNotNull(), token_edits)


def _apply_edits() -> Column:
    def replace_token(token: Column, edit: Column) -> Column:
        is_uppercase_name = edit["kind"].isin(*NAME_KINDS) & (token == upper(token))
        surrogate = when(is_uppercase_name, upper(edit["surrogate"])).otherwise(
            edit["surrogate"]
        )
        return coalesce(concat(edit["lead"], surrogate), token)

    text = col("row.text")
    gaps = split(text, _TOKEN_PATTERN)
    replacements = zip_with("tokens", "edits", replace_token)
    segments = zip_with(
        gaps, replacements, lambda gap, replacement: concat_ws("", gap, replacement)
    )
    return when(isnull("edits"), text).otherwise(array_join(segments, ""))
