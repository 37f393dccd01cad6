SELECT
    lower(fstype_name) AS fstype,
    count(*) AS mounts,
    count(*) FILTER (counted_disk) AS counted_disks,
    count(*) FILTER (windows_local) AS windows_local,
    count(*) FILTER (windows_remote) AS windows_remote,
    count(*) FILTER (unix_local) AS unix_local,
    count(*) FILTER (unix_remote) AS unix_remote,
    count(*) FILTER (NOT covered) AS uncovered,
    coalesce(sum(capacity) FILTER (NOT covered), 0)::BIGINT AS uncovered_mb
FROM (
    SELECT *, windows_local OR windows_remote OR unix_local OR unix_remote AS covered
    FROM ${classified_mounts}
)
GROUP BY fstype
