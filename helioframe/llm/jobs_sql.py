"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(table: str, key: str, pattern: str) -> str:
    """Build a query with one row per word: its 1-based `word_no` and `ahead`, up to ten words starting at it."""
    return f"""
    SELECT {key}, word_no,
        list(word) OVER (PARTITION BY {key} ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
        FROM (SELECT {key}, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{pattern}') AS words FROM {table})
    )"""


EXACT_DUPLICATES = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM squeezed
WINDOW ranked AS (PARTITION BY content ORDER BY n_points DESC, doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(ahead[:3], ' ') AS shingle
    FROM ({_words("documents", "doc_id", _NON_WHITESPACE_PATTERN)}) WHERE len(ahead) >= 3 OR word_no = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * shared.n >= 90 * (one.n + other.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON target = a
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH words AS ({_words("documents", "doc_id", _ALPHANUMERIC_PATTERN)}), item_windows AS (
    SELECT item_id, len(ahead) AS width, array_to_string(ahead, ' ') AS phrase
    FROM ({_words("benchmark", "item_id", _ALPHANUMERIC_PATTERN)}) WHERE len(ahead) = 10 OR word_no = 1
), text_windows AS (
    SELECT doc_id, word_no, array_to_string(ahead[:width], ' ') AS phrase
    FROM words, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(word_no, word_no + width)) AS hit
    FROM text_windows JOIN item_windows USING (phrase)
), sizes AS (
    SELECT doc_id, count(word_no) AS n_words FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

ARCHIVED_PAGES = """
WITH placed AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM placed
"""


def _nearest_centroids_cte(step: int) -> str:
    return f"""nearest_{step} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN codebooks_{step} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""


def _update_centroids_cte(step: int) -> str:
    return f"""codebooks_{step + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT AS centre
    FROM codebooks_{step} LEFT JOIN (
        SELECT part, entry, place, sum(x) AS total, count(*) AS n
        FROM components JOIN nearest_{step} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""


EMBEDDING_CODES = f"""
WITH kept AS (
    SELECT * FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, (place - 1) * 8 // width AS part, place, floor(4096 * component::DOUBLE)::BIGINT AS x
    FROM (
        SELECT vec_id, len(embedding) AS width, unnest(embedding) AS component,
            generate_subscripts(embedding, 1) AS place
        FROM kept
    )
), codebooks_0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre FROM components QUALIFY entry < 16
), {", ".join(f"{_nearest_centroids_cte(step)}, {_update_centroids_cte(step)}" for step in range(6))}, {_nearest_centroids_cte(6)},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest_6 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM codebooks_6) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""
