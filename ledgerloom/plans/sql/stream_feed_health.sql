SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start,
    sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS) AS late_messages,
    count(*) FILTER (change_type != 'void' AND date IS NULL) AS bad_dates,
    floor(max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM cleaned_rows
JOIN (SELECT message_id, count(*) AS copies FROM bank_feed GROUP BY message_id) USING (message_id)
GROUP BY window_start
