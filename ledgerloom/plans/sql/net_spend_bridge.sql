WITH sorted_out AS (
    SELECT account_id, month, category, spend,
        CASE
            WHEN line_id NOT IN (SELECT line_id FROM dedupe_transactions) THEN 'repeated'
            WHEN line_id IN (SELECT debit_line_id FROM match_transfers WHERE own_transfer) THEN 'own'
            ELSE 'spent'
        END AS kind,
        least(spend, coalesce(paid_back, 0)) AS taken_back
    FROM spend_transactions
    LEFT JOIN (
        SELECT purchase_line_id AS line_id, sum(refund_amount) AS paid_back
        FROM match_refunds GROUP BY ALL
    ) USING (line_id)
)
SELECT account_id, month, category, sum(spend)::DECIMAL(28, 2) AS gross,
    sum(if(kind = 'repeated', spend, 0))::DECIMAL(28, 2) AS repeated,
    sum(if(kind = 'own', spend, 0))::DECIMAL(28, 2) AS own_transfers,
    sum(if(kind = 'spent', taken_back, 0))::DECIMAL(28, 2) AS refunded,
    sum(if(kind = 'spent', spend - taken_back, 0))::DECIMAL(28, 2) AS net
FROM sorted_out
GROUP BY ALL
