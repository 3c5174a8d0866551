-- needs: silver_trips
SELECT
    ride_id,
    trip_duration_seconds,
    (floor(epoch(ended_at)) - floor(epoch(started_at)))::BIGINT AS elapsed_seconds,
    trip_duration_seconds - elapsed_seconds AS gap_seconds,
    abs(gap_seconds) BETWEEN 3540 AND 3660 AS is_clock_shift
FROM silver_trips
WHERE schema_era = 'legacy' AND abs(gap_seconds) > 60
