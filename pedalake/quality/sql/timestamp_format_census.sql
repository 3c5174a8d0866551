WITH texts (source_file, column_name, raw) AS (
    SELECT source_file, unnest(['starttime', 'stoptime']), unnest([starttime, stoptime]) FROM trips_raw_legacy
    UNION ALL
    SELECT source_file, unnest(['started_at', 'ended_at']), unnest([started_at, ended_at]) FROM trips_raw_current
),
shaped AS (
    SELECT
        *,
        regexp_replace(raw, '[0-9]', '9', 'g') AS shape,
        coalesce(TRY_CAST(raw AS TIMESTAMP), try_strptime(raw, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])) AS parsed,
        CASE
            WHEN column_name LIKE '%time'
                THEN regexp_full_match(shape, '9999-99-99 99:99:99(\.9{1,4})?|99?/99?/9999 (99:99:99|99?:99)')
            ELSE regexp_full_match(shape, '9999-99-99 99:99:99\.9{1,3}')
        END AS known_shape
    FROM texts
)
SELECT
    source_file, column_name, shape,
    count(*) AS value_count, count(parsed) FILTER (known_shape) AS parsed_count, min(raw) AS example
FROM shaped
GROUP BY ALL
