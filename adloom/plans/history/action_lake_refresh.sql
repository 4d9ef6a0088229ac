WITH usable AS (
    SELECT *, action_ts::DATE AS action_date FROM action_history
    WHERE action_id IS NOT NULL AND action_ts IS NOT NULL
)
SELECT action_date, count(*) AS row_count, count(DISTINCT action_id) AS action_ids,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM usable
GROUP BY action_date
HAVING max(exported_at) >= TIMESTAMP '2021-03-25'
