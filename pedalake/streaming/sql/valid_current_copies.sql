-- needs: conform_current_trips
-- The current-era rows that the marts could count, with whether each is its ride's winner within this table.
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY ride_id
            ORDER BY
                ingestion_timestamp DESC, source_file DESC, started_at DESC, ended_at DESC, trip_duration_seconds DESC,
                start_station_id DESC, end_station_id DESC, rideable_type DESC, start_station_name DESC, start_lat DESC,
                start_lng DESC, end_station_name DESC, end_lat DESC, end_lng DESC, rider_type DESC, schema_era DESC
        ) = 1 AS is_winner
    FROM conform_current_trips
)
WHERE trip_duration_seconds BETWEEN 1 AND 86400
    AND start_station_id || end_station_id IS NOT NULL
    AND start_lat + start_lng + end_lat + end_lng IS NOT NULL
    AND least(start_lat, end_lat) >= 40.4 AND greatest(start_lat, end_lat) <= 41.0
    AND least(start_lng, end_lng) >= -74.3 AND greatest(start_lng, end_lng) <= -73.6
    AND (schema_era <> 'current' OR year(started_at) >= 2020)
    AND ended_at > started_at
