-- needs: silver_trips
WITH bounds (upper_seconds) AS (
    FROM generate_series(60, 3600, 60)
    UNION FROM generate_series(3600, 86400, 3600)
    UNION FROM generate_series(86400, 2592000, 86400)
),
placed AS (
    SELECT schema_era, upper_seconds, cume_dist() OVER (PARTITION BY schema_era ORDER BY upper_seconds) AS share
    FROM silver_trips ASOF LEFT JOIN bounds ON trip_duration_seconds <= upper_seconds
)
SELECT schema_era, upper_seconds, count(*) AS trip_count, max(share) AS cumulative_share FROM placed GROUP BY ALL
