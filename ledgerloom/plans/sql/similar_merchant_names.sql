-- Two names are one edit apart if what is left between their common start and end is that short.
WITH names AS (
    SELECT merchant, length(merchant) AS size, count(*) AS transactions
    FROM extract_merchants WHERE length(merchant) >= 8 GROUP BY merchant
), ends AS (
    SELECT *, unnest([merchant[:3], merchant[-3:]]) AS either_end FROM names
)
SELECT DISTINCT a.merchant AS merchant_a, b.merchant AS merchant_b,
    a.transactions AS transactions_a, b.transactions AS transactions_b
FROM ends AS a JOIN ends AS b USING (either_end)
WHERE a.merchant < b.merchant AND abs(a.size - b.size) <= 1 AND list_bool_or([
    left(a.merchant, kept) = left(b.merchant, kept)
        AND right(a.merchant, greatest(a.size, b.size) - kept - 1)
            = right(b.merchant, greatest(a.size, b.size) - kept - 1)
    FOR kept IN range(greatest(a.size, b.size))])
