"""DuckDB reference queries for the corpus job output columns that have an exact expected value."""

_WORDS = r"""
split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
)"""


def _windows_cte(length: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
    )
    QUALIFY count(*) OVER ahead = {length}
)"""


REPEATED_PASSAGES = f"""
WITH {_WORDS}, {_windows_cte(13)},
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

REPETITION_QUALITY = rf"""
WITH {_WORDS}, {_windows_cte(3)},
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeats),
counted AS (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM split
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN counted USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH sides AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM sides
),
items AS (
    SELECT *, least(len(words), 10) AS size FROM split WHERE item_id IS NOT NULL AND len(words) > 0
),
item_starts AS (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items),
item_windows AS (SELECT item_id, words[place : place + size - 1] AS phrase FROM item_starts),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE item_id IS NULL
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS following
    FROM placed
),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM ahead),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS place
    FROM sized JOIN item_windows ON following[1 : size] = phrase
),
per_doc AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN per_doc USING (doc_id)
WHERE item_id IS NULL
"""

# Water-filling allocation: a source is capped (is_full) if, at the level where it reaches its cap,
# the total allocation is still below the corpus word count.
SOURCE_MIX = f"""
WITH {_WORDS},
sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM split GROUP BY source
),
judged AS (
    SELECT *, (
        SELECT sum(least(3 * other.source_size, 3 * own.source_size / own.weight * other.weight))
               < sum(other.source_size)
        FROM sources AS other
    ) AS is_full
    FROM sources AS own
),
targets AS (
    SELECT source, source_size, least(3 * source_size, weight * (
        SELECT sum(if(is_full, -2, 1) * source_size) / sum(weight) FILTER (NOT is_full) FROM judged
    ))::DOUBLE AS target
    FROM judged
)
SELECT doc_id, len(words) AS size, source_size, target
FROM split JOIN targets ON split.source IS NOT DISTINCT FROM targets.source
"""

DOCUMENT_LICENSES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
),
labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onwards = 'public'
             AND lead(word, 2) OVER onwards = 'license' THEN 'gpl'
    END AS label
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
),
found AS (
    SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
           array_to_string(list_sort(list(DISTINCT label)), ',') AS labels
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
"""


def _assign_clusters_cte(iteration: int) -> str:
    return f"""
assigned{iteration} AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids{iteration} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""


def _update_centroids_cte(iteration: int) -> str:
    return f"""
centroids{iteration + 1} AS (
    SELECT cluster, axis, coalesce(mean, c) AS c
    FROM centroids{iteration} LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN assigned{iteration} USING (vec_id) GROUP BY cluster, axis
    ) USING (cluster, axis)
)"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
),
seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM kept QUALIFY cluster < 16
),
centroids0 AS (SELECT cluster, axis, x AS c FROM seeds JOIN components USING (vec_id)),
{",".join(f"{_assign_clusters_cte(iteration)}, {_update_centroids_cte(iteration)}" for iteration in range(3))}, {_assign_clusters_cte(3)}
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned3 JOIN (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids3 GROUP BY cluster
) USING (cluster)
"""
