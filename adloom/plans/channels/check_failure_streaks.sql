WITH results AS (
    SELECT string_split(path, '/')[2] AS channel, *
    FROM check_results
    WHERE regexp_full_match(path, '(?s)outputs/[^/]*/.*checks.*\.parquet')
),
runs AS (
    SELECT channel, dataset, constraint_name, checked_at,
           count(*) FILTER (constraint_status = 'Failure') > 0 AS failed
    FROM results
    WHERE dataset IS NOT NULL AND constraint_name IS NOT NULL AND checked_at IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, sum((NOT failed)::INTEGER) OVER series AS streak, lead(checked_at) OVER series AS next_run
    FROM runs
    WINDOW series AS (PARTITION BY channel, dataset, constraint_name ORDER BY checked_at)
)
SELECT channel, dataset, constraint_name, min(checked_at) AS first_failed_at,
       max(checked_at) AS last_failed_at, count(*) AS runs,
       last(next_run ORDER BY checked_at) AS recovered_at
FROM numbered
WHERE failed
GROUP BY channel, dataset, constraint_name, streak
