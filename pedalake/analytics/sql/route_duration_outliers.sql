-- needs: eligible_trips
WITH centred AS (
    SELECT
        ride_id, start_station_id, end_station_id, trip_duration_seconds,
        quantile_disc(trip_duration_seconds, 0.5) OVER (PARTITION BY start_station_id, end_station_id) AS median_seconds
    FROM eligible_trips
    WHERE start_station_id <> end_station_id
    QUALIFY count(*) OVER (PARTITION BY start_station_id, end_station_id) >= 10
)
SELECT
    *,
    quantile_disc(abs(trip_duration_seconds - median_seconds), 0.5)
        OVER (PARTITION BY start_station_id, end_station_id) AS mad_seconds
FROM centred
QUALIFY mad_seconds > 0 AND abs(trip_duration_seconds - median_seconds) > 5 * mad_seconds
