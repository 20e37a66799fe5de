WITH named AS (SELECT * FROM dedupe_transactions JOIN narrations USING (narration))
SELECT refund.line_id AS refund_line_id, refund.account_id, refund.merchant,
    refund.amount AS refund_amount, purchase.line_id AS purchase_line_id,
    -purchase.amount AS purchase_amount, (refund.date - purchase.date)::INT AS days_between
FROM (SELECT * FROM named WHERE amount > 0 AND regexp_matches(shouted, 'REFUND|REVERSAL')) AS refund
LEFT JOIN named AS purchase ON purchase.account_id = refund.account_id
    AND purchase.merchant = refund.merchant AND purchase.merchant NOT IN ('Other', '')
    AND -purchase.amount >= refund.amount AND refund.date - purchase.date BETWEEN 0 AND 6
QUALIFY row_number() OVER (
    PARTITION BY refund.line_id
    ORDER BY -purchase.amount != refund.amount, purchase.date DESC, purchase.line_id
) = 1
