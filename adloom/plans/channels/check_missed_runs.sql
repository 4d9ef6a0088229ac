WITH ran AS (
    SELECT DISTINCT string_split(path, '/')[2] AS channel, dataset, checked_at::DATE AS day
    FROM check_results
    WHERE regexp_full_match(path, '(?s)outputs/[^/]*/.*checks.*\.parquet')
      AND dataset IS NOT NULL AND checked_at IS NOT NULL
),
due AS (
    SELECT channel, dataset,
           unnest(generate_series(min(day), (SELECT max(day) FROM ran), INTERVAL 1 DAY))::DATE AS day
    FROM ran GROUP BY channel, dataset
),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY channel, dataset ORDER BY day))::INTEGER AS stretch
    FROM due ANTI JOIN ran USING (channel, dataset, day)
)
SELECT channel, dataset, min(day) AS first_missed, max(day) AS last_missed, count(*)::INTEGER AS days,
       max(day) = (SELECT max(day) FROM ran) AS ongoing
FROM missed
GROUP BY channel, dataset, stretch
