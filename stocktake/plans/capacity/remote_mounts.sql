WITH parsed AS (
    SELECT
        *,
        regexp_extract(
            filesystem,
            '(?s)^(?:\\\\([A-Za-z0-9][A-Za-z0-9.-]*)\\|([A-Za-z0-9][A-Za-z0-9.-]*):/)(.*)',
            ['windows_host', 'unix_host', 'path']
        ) AS parts
    FROM mountpoints
)
SELECT *, lower(concat(parts.windows_host, parts.unix_host)) AS host, parts.path AS path
FROM parsed
WHERE host <> ''
