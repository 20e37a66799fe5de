WITH centred AS (
    SELECT *, median(spend::DECIMAL(24, 4)) OVER (PARTITION BY category) AS middle
    FROM spend_transactions
), spread AS (
    SELECT *, median(abs(spend - middle)) OVER (PARTITION BY category) AS deviation FROM centred
)
SELECT line_id, category, spend, middle::DOUBLE AS cat_median, deviation::DOUBLE AS cat_mad,
    0.6745 * (spend - middle)::DOUBLE / cat_mad AS robust_z
FROM spread
WHERE deviation > 0 AND abs(robust_z) > 3.5 + 1e-9
