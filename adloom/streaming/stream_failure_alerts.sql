WITH results AS (
    SELECT string_split(path, '/')[2] AS channel, *
    FROM check_results
    WHERE regexp_full_match(path, '(?s)outputs/[^/]*/.*checks.*\.parquet')
)
SELECT channel, constraint_name, checked_at::DATE AS alert_date, count(*) AS failures,
       count(DISTINCT dataset) AS datasets, min(checked_at) AS first_failed_at
FROM results
WHERE constraint_status = 'Failure'
GROUP BY 1, 2, 3
