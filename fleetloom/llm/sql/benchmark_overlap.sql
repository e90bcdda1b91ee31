WITH texts AS (
  SELECT doc_id, NULL AS item_id, text FROM documents
  UNION ALL
  SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), words AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM texts
), items AS (
  SELECT item_id, w, least(len(w), 13) AS width FROM words WHERE doc_id IS NULL AND len(w) > 0
), item_windows AS (
  SELECT item_id,
    unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS gram
  FROM items
), sized AS (
  SELECT doc_id, w, unnest((SELECT list(DISTINCT width) FROM items)) AS width
  FROM words WHERE doc_id IS NOT NULL
), document_windows AS (
  SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS first_word,
    unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS gram
  FROM sized
), hits AS (
  SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
  FROM document_windows JOIN item_windows USING (gram)
), totals AS (
  SELECT doc_id, len(w) AS n_words FROM words WHERE doc_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM totals LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
