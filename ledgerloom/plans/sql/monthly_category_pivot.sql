SELECT month,
    sum(if(category = 'Rent', spend, 0))::DECIMAL(28, 2) AS rent,
    sum(if(category = 'Loan EMI', spend, 0))::DECIMAL(28, 2) AS loan_emi,
    sum(if(category = 'Investments', spend, 0))::DECIMAL(28, 2) AS investments,
    sum(if(category = 'Insurance', spend, 0))::DECIMAL(28, 2) AS insurance,
    sum(if(category = 'Utilities', spend, 0))::DECIMAL(28, 2) AS utilities,
    sum(if(category = 'Subscriptions', spend, 0))::DECIMAL(28, 2) AS subscriptions,
    sum(if(category = 'Food Delivery', spend, 0))::DECIMAL(28, 2) AS food_delivery,
    sum(if(category = 'Groceries', spend, 0))::DECIMAL(28, 2) AS groceries,
    sum(if(category = 'Dining Out', spend, 0))::DECIMAL(28, 2) AS dining_out,
    sum(if(category = 'Transport', spend, 0))::DECIMAL(28, 2) AS transport,
    sum(if(category = 'Fuel', spend, 0))::DECIMAL(28, 2) AS fuel,
    sum(if(category = 'Shopping', spend, 0))::DECIMAL(28, 2) AS shopping,
    sum(if(category = 'Entertainment', spend, 0))::DECIMAL(28, 2) AS entertainment,
    sum(if(category = 'Medical', spend, 0))::DECIMAL(28, 2) AS medical,
    sum(if(category = 'Education', spend, 0))::DECIMAL(28, 2) AS education,
    sum(if(category = 'Travel', spend, 0))::DECIMAL(28, 2) AS travel,
    sum(if(category = 'ATM Withdrawal', spend, 0))::DECIMAL(28, 2) AS atm_withdrawal,
    sum(if(category = 'Bank Charges', spend, 0))::DECIMAL(28, 2) AS bank_charges,
    sum(if(category = 'Cheque Payment', spend, 0))::DECIMAL(28, 2) AS cheque_payment,
    sum(if(category = 'Transfer', spend, 0))::DECIMAL(28, 2) AS transfer,
    sum(if(category = 'Uncategorized', spend, 0))::DECIMAL(28, 2) AS uncategorized,
    sum(spend)::DECIMAL(28, 2) AS total
FROM spend_transactions
GROUP BY month
