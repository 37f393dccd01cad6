WITH texts AS (
    SELECT row_number() OVER () AS text_no, *,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size,
        unnest([
            array_to_string(words[place:place + 9], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 9, 1))
        ]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT text_no, size,
        unnest(generate_series(1, len(words) - size + 1)) AS first_word,
        unnest([
            array_to_string(words[place:place + size - 1], ' ')
            FOR place IN generate_series(1, len(words) - size + 1)
        ]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT text_no, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT text_no, item_id, unnest(range(first_word, first_word + size)) AS word
        FROM runs JOIN windows USING (size, phrase)
    )
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
