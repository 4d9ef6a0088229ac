WITH dated AS (
    SELECT channel, report_date >= DATE '2021-03-01' AS is_test,
           COLUMNS(* EXCLUDE (channel, report_date, loaded_at))::VARCHAR
    FROM channel_facts WHERE report_date IS NOT NULL
),
cells AS (
    SELECT *, count(value) FILTER (NOT is_test) OVER same AS in_training,
           count(value) FILTER (is_test) OVER same AS in_test
    FROM dated UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        row_id, campaign, placement, device, impressions, clicks, spend_cents, currency))
    WINDOW same AS (PARTITION BY channel, column_name, value)
),
rules AS (
    SELECT channel, column_name,
           unnest(['not_null', 'not_negative', 'unique', 'known_values']) AS rule,
           count(*) FILTER (NOT is_test) AS training_rows, count(*) FILTER (is_test) AS test_rows,
           unnest([
               count(*) FILTER (NOT is_test AND value IS NULL) = 0,
               column_name IN ('impressions', 'clicks', 'spend_cents')
                   AND count(*) FILTER (NOT is_test AND starts_with(value, '-')) = 0,
               column_name = 'row_id' AND max(in_training) = 1,
               column_name IN ('campaign', 'placement', 'device', 'currency')
                   AND count(DISTINCT value) FILTER (NOT is_test) <= 10]) AS applies,
           unnest([
               count(*) FILTER (is_test AND value IS NULL),
               count(*) FILTER (is_test AND starts_with(value, '-')),
               count(*) FILTER (is_test AND in_test > 1),
               count(value) FILTER (is_test AND in_training = 0)]) AS violations
    FROM cells GROUP BY channel, column_name HAVING max(in_training) > 0
)
SELECT * EXCLUDE (applies), violations = 0 AS holds FROM rules WHERE applies
