WITH latest AS (
    SELECT string_split(path, '/')[2] AS channel, dataset, constraint_name, checked_at,
           constraint_status IS NOT DISTINCT FROM 'Failure' AS failed
    FROM check_results
    WHERE regexp_full_match(path, '(?s)outputs/[^/]*/.*checks.*\.parquet')
      AND dataset IS NOT NULL AND constraint_name IS NOT NULL AND checked_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel, dataset, constraint_name ORDER BY checked_at DESC, failed DESC) = 1
),
open_constraints AS (
    SELECT channel, constraint_name, count(*) FILTER (failed) AS failing, count(*) AS datasets,
           max(checked_at) FILTER (failed) AS failed_at
    FROM latest GROUP BY ALL HAVING failing > 0
)
SELECT channel, count(*) AS constraints, sum(failing)::BIGINT AS open_failures,
       max(failed_at) AS last_failed_at,
       string_agg(constraint_name || ' fails on ' || failing || ' of ' || datasets
                  || ' datasets, last on ' || failed_at::DATE, chr(10) ORDER BY constraint_name) AS message
FROM open_constraints
GROUP BY channel
