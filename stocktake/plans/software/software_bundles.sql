WITH holdings AS (SELECT DISTINCT device_fk, title FROM ${software_findings}),
fleet AS (SELECT count(DISTINCT device_fk) AS n, greatest(5, 0.02 * n) AS needed FROM holdings),
common AS (
    SELECT device_fk, title, count(*) OVER (PARTITION BY title) / n AS share
    FROM holdings, fleet
    QUALIFY count(*) OVER (PARTITION BY title) >= needed
),
combinations AS (
    SELECT a.title AS title_1, b.title AS title_2, '' AS title_3, a.share * b.share AS by_chance
    FROM common a
    JOIN common b ON b.device_fk = a.device_fk AND b.title > a.title
    UNION ALL
    SELECT a.title, b.title, c.title, a.share * b.share * c.share
    FROM common a
    JOIN common b ON b.device_fk = a.device_fk AND b.title > a.title
    JOIN common c ON c.device_fk = a.device_fk AND c.title > b.title
)
SELECT title_1, title_2, title_3, count(*) AS devices, count(*) / n / min(by_chance) AS lift
FROM combinations, fleet
GROUP BY title_1, title_2, title_3, n, needed
HAVING count(*) >= needed
