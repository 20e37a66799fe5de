SELECT account_id, place, date::VARCHAR AS date_text, category, merchant,
    format('{:,}', round(spend)::BIGINT - (spend % 2 = 0.5)::INT) AS spend_text,
    printf('%.2f', round_even(round(z_score * 100, 7), 0) / 100) AS z_text
FROM account_outliers
WHERE place <= 20
