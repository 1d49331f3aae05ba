-- uses: delivered
WITH staged AS (
    SELECT r.*, names, to_json(r) AS doc, count(*) OVER (PARTITION BY r.transaction_id) AS copies
    FROM delivered
),
logged AS (
    SELECT *, to_json(d) AS doc, count(*) OVER (PARTITION BY request_id) AS copies
    FROM model_decisions AS d
),
faults AS (
    SELECT 'raw_transactions' AS table_name,
        unnest([('not_null ' || name, (doc ->> name) IS NULL) FOR name IN names[:13]] || [
            ('primary_key transaction_id', copies > 1 AND transaction_id IS NOT NULL),
            ('check amount', amount < 0.005),
            ('check device_trust_score', device_trust_score NOT BETWEEN 0 AND 1),
            ('check account_age_days', account_age_days < 0),
            ('check velocity_1h', velocity_1h < 0),
            ('check distance_km', distance_km < 0),
            ('check chargeback_history', chargeback_history < 0),
            ('check is_fraud', is_fraud NOT IN (0, 1)),
            ('width currency', length(currency) <> 3),
            ('width country', length(country) <> 2)]) AS fault
    FROM staged
    UNION ALL
    SELECT 'model_decisions',
        unnest([('not_null ' || name, (doc ->> name) IS NULL) FOR name IN json_keys(doc)] || [
            ('primary_key request_id', copies > 1 AND request_id IS NOT NULL),
            ('check risk_score', risk_score NOT BETWEEN 0 AND 1),
            ('check decision', decision NOT IN ('approve', 'review'))])
    FROM logged
)
SELECT table_name, split_part(fault[1], ' ', 1) AS rule, split_part(fault[1], ' ', 2) AS field,
    count(*) FILTER (fault[2]) AS violations, count(*) AS rows_checked
FROM faults
GROUP BY ALL
