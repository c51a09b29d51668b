WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), pieces AS MATERIALIZED (
    -- A slice costs as much as the whole value, so windows are taken from short, overlapping pieces.
    SELECT doc_id, skipped, bytes[skipped + 1:skipped + 699] AS piece
    FROM (SELECT *, unnest(range(0, octet_length(bytes), 500)) AS skipped FROM texts)
), windows AS (
    SELECT doc_id, skipped + i AS place, hex(piece[i:i]) AS digits,
           CASE WHEN i + 199 <= octet_length(piece) THEN md5_number(piece[i:i + 199]) END AS passage
    FROM (SELECT *, unnest(generate_series(1, least(octet_length(piece), 500))) AS i FROM pieces)
), counted AS (
    SELECT doc_id, place, digits, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM counted
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
