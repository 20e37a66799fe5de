-- Quotients are taken in whole paise and tenths of a percent; an exact half goes to the even one.
WITH quotients AS (
    SELECT *, list_transform(
        [[(abs(net_savings) * 100000)::HUGEINT, (total_income * 100)::HUGEINT],
         [(total_spend * 100)::HUGEINT, months_covered]],
        lambda q: if(q[2] = 0, 0,
            (2 * q[1] + q[2]) // (2 * q[2]) - ((2 * q[1]) % (4 * q[2]) = q[2])::INT)) AS nearest
    FROM account_summary WHERE transaction_count > 0
), printed AS (
    SELECT *, list_transform(
        [(total_income * 100)::HUGEINT, (total_spend * 100)::HUGEINT, (net_savings * 100)::HUGEINT,
         nearest[2]],
        lambda paise: format('Rs {}{:,}.{:02d}', if(paise < 0, '-', ''),
            (abs(paise) // 100)::BIGINT, (abs(paise) % 100)::INT)) AS sums
    FROM quotients
)
SELECT account_id, months_covered::VARCHAR AS months_covered,
    transaction_count::VARCHAR AS transaction_count,
    sums[1] AS total_income, sums[2] AS total_spend, sums[3] AS net_savings,
    concat(if(printed.net_savings < 0 AND printed.total_income > 0, '-', ''),
        nearest[1] // 10, '.', nearest[1] % 10, '%') AS savings_rate,
    sums[4] AS avg_monthly_spend
FROM printed
