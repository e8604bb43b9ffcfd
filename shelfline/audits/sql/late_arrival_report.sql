SELECT table_name, received_at::DATE AS received_date, count(*) AS row_count,
       count(*) - count(created_at) AS untimed_rows,
       count(*) FILTER (received_at < created_at) AS early_rows,
       count(*) FILTER (received_at > created_at + INTERVAL 24 HOUR) AS late_rows,
       max(epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS max_lag_s
FROM (
    SELECT 'app_visits' AS table_name, visit_id, created_at, received_at FROM app_visits
    UNION SELECT 'app_responses', resp_id, created_at, received_at FROM app_responses
)
GROUP BY ALL
