SELECT
    'legacy' || bikeid || starttime AS ride_id,
    NULL::VARCHAR AS rideable_type,
    times[1] AS started_at,
    times[2] AS ended_at,
    CASE WHEN regexp_full_match(tripduration, ' *[+-]?\d+ *') THEN TRY_CAST(tripduration AS BIGINT) END
        AS trip_duration_seconds,
    start_station_id,
    start_station_name,
    degrees[1] AS start_lat,
    degrees[2] AS start_lng,
    end_station_id,
    end_station_name,
    degrees[3] AS end_lat,
    degrees[4] AS end_lng,
    CASE usertype WHEN 'Subscriber' THEN 'member' WHEN 'Customer' THEN 'casual' ELSE lower(usertype) END AS rider_type,
    bikeid AS bike_id,
    source_file,
    make_timestamp(epoch_us(TRY_CAST(ingestion_timestamp AS TIMESTAMPTZ))) AS ingestion_timestamp,
    schema_era
FROM (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,4})?')
                    THEN TRY_CAST(t AS TIMESTAMP)
                WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d') THEN try_strptime(t, '%m/%d/%Y %H:%M:%S')
                WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') THEN try_strptime(t, '%m/%d/%Y %H:%M')
            END
            FOR t IN [starttime, stoptime]
        ] AS times,
        [
            CASE WHEN regexp_full_match(d, '[0-9. eE+-]+') THEN TRY_CAST(d AS DOUBLE) END
            FOR d IN [start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude]
        ] AS degrees
    FROM trips_raw_legacy
)
