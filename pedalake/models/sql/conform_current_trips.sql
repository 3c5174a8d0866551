SELECT
    ride_id,
    rideable_type,
    times[1] AS started_at,
    times[2] AS ended_at,
    whole_seconds[2] - whole_seconds[1] AS trip_duration_seconds,
    start_station_id,
    start_station_name,
    degrees[1] AS start_lat,
    degrees[2] AS start_lng,
    end_station_id,
    end_station_name,
    degrees[3] AS end_lat,
    degrees[4] AS end_lng,
    member_casual AS rider_type,
    NULL::VARCHAR AS bike_id,
    source_file,
    make_timestamp(epoch_us(TRY_CAST(ingestion_timestamp AS TIMESTAMPTZ))) AS ingestion_timestamp,
    schema_era
FROM (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}')
                    THEN TRY_CAST(t AS TIMESTAMP)
            END
            FOR t IN [started_at, ended_at]
        ] AS times,
        [floor(epoch(TRY_CAST(t AS TIMESTAMP)))::BIGINT FOR t IN [started_at, ended_at]] AS whole_seconds,
        [
            CASE WHEN regexp_full_match(d, '[0-9. eE+-]+') THEN TRY_CAST(d AS DOUBLE) END
            FOR d IN [start_lat, start_lng, end_lat, end_lng]
        ] AS degrees
    FROM trips_raw_current
)
