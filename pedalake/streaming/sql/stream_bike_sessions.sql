-- needs: conform_legacy_trips
WITH checkouts AS (
    SELECT
        bike_id,
        started_at,
        started_at > lag(started_at) OVER (PARTITION BY bike_id ORDER BY started_at) + INTERVAL 60 MINUTES AS opens
    FROM conform_legacy_trips
    WHERE bike_id IS NOT NULL AND started_at IS NOT NULL
    GROUP BY bike_id, started_at
)
SELECT bike_id, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS checkout_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bike_id ORDER BY started_at) AS session_no FROM checkouts)
GROUP BY bike_id, session_no
