WITH results AS (
    SELECT string_split(path, '/')[2] AS channel, *
    FROM check_results
    WHERE regexp_full_match(path, '(?s)outputs/[^/]*/.*checks.*\.parquet')
)
SELECT * EXCLUDE (constraint_status)
FROM results
WHERE channel = 'audio' AND constraint_status = 'Failure'
