WITH worded AS MATERIALIZED (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS MATERIALIZED (
    SELECT doc_id, item_id, place,
           list(word) OVER (
               PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS run
    FROM placed
), phrases AS (
    SELECT item_id, run AS phrase FROM runs WHERE doc_id IS NULL AND (len(run) = 10 OR place = 1)
), candidates AS (
    SELECT doc_id, place, run[:width] AS phrase
    FROM runs JOIN (SELECT DISTINCT len(phrase) AS width FROM phrases) ON width <= len(run)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, CAST(item_id AS varchar) AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM candidates JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
