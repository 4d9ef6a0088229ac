WITH history AS (
    SELECT DISTINCT action_id, action_ts::DATE AS action_date, 1 AS exported FROM action_history
),
lake AS (SELECT DISTINCT action_id, action_date, 1 AS stored FROM action_main)
SELECT action_date, count(exported) AS history_ids, count(stored) AS lake_ids,
       count(*) - lake_ids AS missing_ids, count(*) - history_ids AS surplus_ids,
       CASE WHEN lake_ids = 0 THEN 'absent'
            WHEN missing_ids = 0 AND surplus_ids = 0 THEN 'complete' ELSE 'differs' END AS status
FROM history FULL JOIN lake USING (action_id, action_date)
WHERE action_id IS NOT NULL AND action_date IS NOT NULL
GROUP BY action_date
