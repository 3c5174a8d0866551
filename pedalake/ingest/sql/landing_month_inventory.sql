WITH expected AS (
    SELECT strftime(month, '%Y%m') AS month_key, true AS is_expected
    FROM generate_series(DATE '2014-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) AS months (month)
),
found AS (
    SELECT *, split_part(file_path, '/', 2)[:6] AS month_key
    FROM landing_files
    WHERE regexp_full_match(file_path, '\d{4}-tripdata/\d{6}[^/]*/[^/]+\.csv')
)
SELECT
    month_key,
    CASE WHEN is_expected IS NULL THEN 'unexpected' WHEN count(file_path) = 0 THEN 'missing' ELSE 'present' END AS status,
    count(file_path) AS file_count,
    coalesce(sum(strlen(file_text)), 0)::BIGINT AS total_bytes,
    min(file_path) AS first_path,
    make_timestamp(epoch_us(max(landed_at))) AS last_landed_at
FROM expected FULL JOIN found USING (month_key)
GROUP BY month_key, is_expected
