WITH paced AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY account_id ORDER BY sent_at)
        + INTERVAL 30 MINUTES AS starts_anew
    FROM timely_posts WHERE amount < 0
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY account_id ORDER BY sent_at) AS burst
    FROM paced
)
SELECT account_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS debits,
    sum(-amount)::DECIMAL(28, 2) AS total
FROM numbered
GROUP BY account_id, burst
HAVING debits >= 3
