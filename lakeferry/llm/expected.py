"""DuckDB SQL reference implementations of selected jobs, used by the tests to compute expected results."""

BENCHMARK_OVERLAP_SQL = r"""
WITH items AS (
    SELECT CAST(item_id AS varchar) AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark),
windows AS (
    SELECT item_id, size, array_to_string(words[first:first + size - 1], ' ') AS spelled
    FROM (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0),
        unnest(range(1, len(words) - size + 2)) AS starts(first)),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
runs AS (
    SELECT row_id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS spelled
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row_id, item_id, unnest(range(first, first + size)) AS place
        FROM runs JOIN windows USING (size, spelled))
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
"""

CHAT_ROUND_TRIP_SQL = r"""
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    CAST(sum(length(reply)) AS bigint) AS loss_chars,
    sha256(string_agg(reply, '' ORDER BY place)) AS loss_sha256,
    CAST(sum(chars_so_far) FILTER (ends_example) AS bigint) AS formatted_chars,
    count(*) FILTER (ends_example) AS n_examples
FROM (
    SELECT *, row_number() OVER in_order AS place, IF(role = 'assistant', text, '') AS reply,
        role = 'assistant' OR place = count(*) OVER (PARTITION BY conv_id) AS ends_example,
        sum(length('<|im_start|>' || url_encode(role) || text || '<|im_end|>') + 2
            + len(regexp_extract_all(text, '<\\*\|'))) OVER in_order AS chars_so_far
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING))
GROUP BY conv_id
"""
