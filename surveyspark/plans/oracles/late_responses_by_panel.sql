-- Responses per panel and UTC submission day, with those arriving over 48 hours late.
SELECT panel,
       CAST(to_timestamp(floor(epoch_us(submitted_at) / 86400000000) * 86400) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 48 * 3600000000) AS BIGINT) AS late_rows,
       max((epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0) AS max_delay_hours
FROM survey_responses GROUP BY 1, 2
