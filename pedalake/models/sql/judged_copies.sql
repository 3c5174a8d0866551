-- needs: conformed_trips
-- Every conformed row with its place among its ride's copies, the rules it breaks and its flags.
SELECT
    *,
    start_station_id IS NOT NULL AND end_station_id IS NOT NULL AS is_complete_trip,
    coalesce(trip_duration_seconds > 86400, false) AS is_over24hour_trip,
    row_number() OVER (
        PARTITION BY ride_id
        ORDER BY
            ingestion_timestamp DESC, source_file DESC, started_at DESC, ended_at DESC, trip_duration_seconds DESC,
            start_station_id DESC, end_station_id DESC, rideable_type DESC, start_station_name DESC, start_lat DESC,
            start_lng DESC, end_station_name DESC, end_lat DESC, end_lng DESC, rider_type DESC, bike_id DESC,
            schema_era DESC
    ) AS copy_no,
    [
        reason FOR reason IN [
            CASE WHEN (trip_duration_seconds > 0) IS NOT TRUE THEN 'bad_duration' END,
            CASE WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_station' END,
            CASE
                WHEN start_lat + start_lng + end_lat + end_lng IS NULL
                    OR least(start_lat, end_lat) < 40.4 OR greatest(start_lat, end_lat) > 41.0
                    OR least(start_lng, end_lng) < -74.3 OR greatest(start_lng, end_lng) > -73.6
                    THEN 'out_of_area'
            END,
            CASE WHEN schema_era = 'current' AND year(started_at) < 2020 THEN 'before_era' END,
            CASE WHEN (started_at < ended_at) IS NOT TRUE THEN 'bad_times' END
        ] IF reason IS NOT NULL
    ] AS reasons
FROM conformed_trips
