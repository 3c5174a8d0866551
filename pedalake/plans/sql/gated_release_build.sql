-- needs: transform_and_test
SELECT
    model,
    CASE WHEN NOT built THEN 'skipped' WHEN tests_failed > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(built, row_count, NULL) AS row_count,
    if(built, tests_run, 0) AS tests_run,
    if(built, tests_failed, 0) AS tests_failed
FROM (
    SELECT *, model = 'silver_trips' OR (SELECT bool_and(passed) FROM silver_data_tests) AS built
    FROM transform_and_test
)
