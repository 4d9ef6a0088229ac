WITH used AS (
    SELECT *, ln(impressions) AS x, ln(spend_cents) AS y
    FROM channel_facts WHERE impressions > 0 AND spend_cents > 0
),
lines AS (
    SELECT channel, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM used GROUP BY channel HAVING count(DISTINCT impressions) >= 2
),
fitted AS (
    SELECT *, intercept + slope * x AS line,
           sqrt(avg((y - intercept - slope * x) ^ 2) OVER (PARTITION BY channel)) AS spread
    FROM used JOIN lines USING (channel)
)
SELECT channel, row_id, report_date, impressions, spend_cents,
       exp(line) AS expected_cents, (y - line) / spread AS score
FROM fitted
WHERE spread >= 0.000001 AND abs(y - line) > 3 * spread
