WITH RECURSIVE costed AS (
    SELECT
        device_pk,
        host_device_fk,
        looped,
        depth,
        (SELECT count(*) FROM devices guest WHERE guest.host_device_fk = host.device_pk) AS guests,
        (
            SELECT coalesce(sum(allocated_cost), 0)::DOUBLE
            FROM ${device_cost_allocation}
            WHERE device_fk = host.device_pk
        ) AS own
    FROM devices host
    JOIN ${host_chain_roots} USING (device_pk)
),
passed AS (
    SELECT device_pk, guests, looped, own, 0::DOUBLE AS received FROM costed WHERE looped OR depth = 0
    UNION ALL
    SELECT guest.device_pk, guest.guests, false, guest.own, (host.own + host.received) / host.guests
    FROM passed host
    JOIN costed guest ON guest.host_device_fk = host.device_pk AND NOT host.looped
),
shares AS (
    SELECT
        application,
        own,
        received,
        (looped OR guests = 0)::INTEGER / count(*) OVER (PARTITION BY device_pk) AS share
    FROM passed
    LEFT JOIN (
        SELECT DISTINCT device_fk, lower(trim(name, ' ')) AS application
        FROM discoveries
        WHERE kind = 'appcomp' AND trim(name, ' ') <> ''
    ) ON device_fk = device_pk
)
SELECT
    application,
    count(*) AS devices,
    sum(own * share) AS direct_cost,
    sum(received * share) AS hosting_cost
FROM shares
GROUP BY application
