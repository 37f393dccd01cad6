WITH cut AS (
    -- Splitting at quotes leaves the unquoted text at the odd places, where commas end fields.
    SELECT DISTINCT
        *,
        [
            if(place % 2 = 1, replace(piece, ',', chr(64976)), piece)
            FOR piece, place IN split(record_text, '"')
        ] AS pieces
    FROM export_records
)
SELECT
    file_name,
    record_no,
    split(array_to_string(pieces, '"'), chr(64976)) AS fields,
    list_bool_and([field SIMILAR TO '"([^"]|"")*"|[^"\r\n]*' FOR field IN fields]) AS well_quoted
FROM cut
WHERE record_no > 0
