WITH texts AS (
    SELECT doc_id, item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead || ' ' AS content, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item, unnest(range(doc.place, doc.place + item.width)) AS place
    FROM windows doc
    JOIN windows item ON doc.word = item.word AND starts_with(doc.content, item.content)
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL AND (item.width = 13 OR item.place = 1)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_places, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_words,
    coalesce(n_places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents
LEFT JOIN (SELECT doc_id, count(*) AS size FROM words GROUP BY doc_id) USING (doc_id)
LEFT JOIN found USING (doc_id)
