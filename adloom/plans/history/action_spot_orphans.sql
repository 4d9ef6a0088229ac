SELECT spot_id, count(*) AS action_rows, count(DISTINCT action_id) AS action_ids,
       min(action_ts) AS first_action_ts, max(action_ts) AS last_action_ts
FROM action_history ANTI JOIN spot_history USING (spot_id)
WHERE spot_id IS NOT NULL
GROUP BY spot_id
