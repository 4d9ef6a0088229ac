WITH incoming AS (
    SELECT * EXCLUDE (exported_at), action_ts::DATE AS action_date
    FROM action_history
    WHERE action_id IS NOT NULL
      AND action_ts >= TIMESTAMP '2021-01-10' AND action_ts < TIMESTAMP '2021-03-01'
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM action_main ANTI JOIN incoming USING (action_date)
