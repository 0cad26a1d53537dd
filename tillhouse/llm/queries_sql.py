"""DuckDB reference queries for the corpus report columns expressible in plain SQL. Tests compare against them."""

_TEXTS_SQL = "SELECT doc_id, coalesce(text, '') AS text FROM documents"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(n_ngrams: str, ngram_size: int | str) -> str:
    """Build SQL that emits one row for each of the first `n_ngrams` n-grams of the `words` list."""
    return f"unnest([array_to_string(words[i + 1:i + {ngram_size}], ' ') FOR i IN range({n_ngrams})])"


TEXT_COUNTS = f"""
WITH texts AS (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM ({_TEXTS_SQL})
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS n_found
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               {_ngrams_sql("len(words) - 4", 5)} AS phrase
        FROM texts
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE n_found > 1)
    GROUP BY doc_id
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           {_ngrams_sql("greatest(len(words) - 4, 1)", 5)} AS s
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
        FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 75 * (a.n_shingles + b.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_BARE_WORD_PATTERN}) AS words FROM documents
), windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size,
           {_ngrams_sql("greatest(len(words) - 9, 1)", 10)} AS w
    FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_BARE_WORD_PATTERN}) AS words FROM benchmark)
    WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           {_ngrams_sql("len(words) - size + 1", "size")} AS w
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (w, size)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
