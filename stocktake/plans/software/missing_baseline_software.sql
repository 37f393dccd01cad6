WITH holdings AS (
    SELECT DISTINCT device_pk, os_fk, title
    FROM ${software_findings}
    JOIN devices ON device_pk = device_fk AND os_fk IS NOT NULL
)
SELECT device_pk, title, os_fk, peers, peers_with_title
FROM (SELECT DISTINCT device_pk, os_fk FROM holdings)
JOIN (SELECT os_fk, count(DISTINCT device_pk) AS peers FROM holdings GROUP BY ALL) USING (os_fk)
JOIN (SELECT os_fk, title, count(*) AS peers_with_title FROM holdings GROUP BY ALL) USING (os_fk)
ANTI JOIN holdings USING (device_pk, title)
WHERE peers >= 10 AND peers_with_title >= 0.8 * peers
