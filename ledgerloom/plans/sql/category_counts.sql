SELECT category, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS place
FROM build_ledger
GROUP BY category
