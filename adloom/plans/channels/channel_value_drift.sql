WITH sides AS (
    SELECT channel, device, spend_cents, shift = 0 AS is_now,
           (date_trunc('month', report_date) + to_months(shift))::DATE AS month
    FROM channel_facts, (VALUES (0), (1)) shifts(shift)
    WHERE report_date IS NOT NULL
),
months AS (
    SELECT channel, month, count(*) FILTER (is_now) AS row_count,
           count(*) FILTER (NOT is_now) AS previous_rows,
           nullif(count(spend_cents) FILTER (is_now), 0) AS spends,
           nullif(count(spend_cents) FILTER (NOT is_now), 0) AS previous_spends
    FROM sides GROUP BY channel, month HAVING row_count > 0 AND previous_rows > 0
),
devices AS (
    SELECT channel, month,
           abs(count(*) FILTER (is_now) / row_count - count(*) FILTER (NOT is_now) / previous_rows) AS gap
    FROM sides JOIN months USING (channel, month)
    GROUP BY channel, month, device, row_count, previous_rows
),
amounts AS (
    SELECT channel, month,
           abs(sum(is_now::INTEGER) OVER up_to / spends
               - sum((NOT is_now)::INTEGER) OVER up_to / previous_spends) AS gap
    FROM sides JOIN months USING (channel, month)
    WHERE spend_cents IS NOT NULL
    WINDOW up_to AS (PARTITION BY channel, month ORDER BY spend_cents)
)
SELECT channel, month, row_count, previous_rows,
       (SELECT sum(gap) / 2 FROM devices d WHERE d.channel = m.channel AND d.month = m.month)
           AS device_distance,
       (SELECT max(gap) FROM amounts a WHERE a.channel = m.channel AND a.month = m.month)
           AS spend_distance
FROM months m
