-- needs: conform_current_trips
WITH arrivals AS (
    SELECT ingestion_timestamp AS load_time, started_at, coalesce(started_at <= load_time, false) AS plausible
    FROM conform_current_trips
),
loads AS (
    SELECT
        load_time,
        (SELECT max(started_at) FROM arrivals WHERE plausible AND load_time < this.load_time) - INTERVAL 30 DAYS AS cutoff
    FROM (SELECT DISTINCT load_time FROM arrivals) AS this
)
SELECT
    loads.*,
    count(*) FILTER (plausible AND (cutoff IS NULL OR started_at >= cutoff)) AS on_time_rows,
    count(*) FILTER (plausible AND started_at < cutoff) AS late_rows,
    count(*) FILTER (NOT plausible) AS implausible_rows
FROM arrivals JOIN loads ON arrivals.load_time IS NOT DISTINCT FROM loads.load_time
GROUP BY ALL
