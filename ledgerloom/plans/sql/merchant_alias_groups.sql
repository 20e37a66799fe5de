WITH RECURSIVE uses AS (
    SELECT merchant, address FROM extract_merchants JOIN parse_narration_fields USING (line_id)
    WHERE merchant NOT IN ('Other', '')
), names AS (
    SELECT merchant, count(*) AS transactions FROM uses GROUP BY merchant
), links AS (
    SELECT DISTINCT a.merchant AS alias, b.merchant AS onward
    FROM (SELECT DISTINCT * FROM uses) AS a JOIN (SELECT DISTINCT * FROM uses) AS b USING (address)
), reached(merchant, alias) AS (
    SELECT merchant, merchant FROM names
    UNION
    SELECT merchant, onward FROM reached JOIN links USING (alias)
)
SELECT own.merchant, own.transactions,
    first(other.merchant ORDER BY other.transactions DESC, other.merchant) AS canonical,
    count(*) AS group_size, sum(other.transactions)::BIGINT AS group_transactions
FROM names AS own JOIN reached USING (merchant) JOIN names AS other ON other.merchant = alias
GROUP BY ALL
