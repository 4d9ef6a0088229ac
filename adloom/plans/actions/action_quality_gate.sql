SELECT exported_at, count(*) AS row_count,
       count(*) FILTER (action_id IS NOT NULL AND action_ts IS NOT NULL) AS complete_rows,
       count(*) FILTER (copies = 1) AS unique_rows,
       count(*) FILTER (action_ts BETWEEN exported_at - INTERVAL 60 DAY AND exported_at) AS timely_rows,
       complete_rows * 100 >= row_count * 99 AND unique_rows * 100 >= row_count * 95
           AND timely_rows * 100 >= row_count * 99 AS passed,
       CASE WHEN passed THEN row_count ELSE 0 END AS published_rows
FROM (SELECT *, count(action_id) OVER (PARTITION BY exported_at, action_id) AS copies
      FROM action_history)
GROUP BY exported_at
