-- The input of `featured`, when only the store is needed.
records AS (SELECT 'store' AS origin, * FROM transaction_events)
