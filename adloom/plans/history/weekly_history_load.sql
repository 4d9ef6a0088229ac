WITH input AS (
    SELECT 'spots' AS dataset, spot_id AS id, aired_at::DATE AS day FROM spot_history
    UNION ALL
    SELECT 'actions', action_id, action_ts::DATE FROM action_history
)
SELECT dataset, day, count(id) FILTER (day IS NOT NULL) AS loaded_rows,
       count(DISTINCT id) FILTER (day IS NOT NULL) AS loaded_ids,
       count(*) - loaded_rows AS rejected_rows
FROM input
GROUP BY dataset, day
