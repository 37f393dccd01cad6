WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS text_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT text_no,
        unnest([
            array_to_string(words[place:place + 4], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (
    SELECT text_no, count(*) AS size FROM shingles GROUP BY text_no
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.text_no AS one, b.text_no AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.text_no = one
    JOIN sizes b ON b.text_no = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reached AS (
    SELECT text_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = text_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.text_no = texts.text_no) AS component_id
FROM texts LEFT JOIN sizes USING (text_no)
