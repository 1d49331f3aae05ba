SELECT transaction_id, 1 / (1 + exp(-greatest(least(z, 30), -30))) AS risk_score,
    if(risk_score >= 0.5, 'review', 'approve') AS decision
FROM (
    SELECT transaction_id,
        -4.2 + 0.45 * ln(1 + amount::DOUBLE) + 1.8 * (1 - device_trust_score)
        + 0.9 * is_new_device::DOUBLE + 0.22 * velocity_1h::DOUBLE + 0.006 * distance_km
        + 0.75 * chargeback_history::DOUBLE
        + 0.55 * (merchant_category IN ('gaming', 'electronics'))::DOUBLE
        + 0.7 * (hour(timezone('UTC', event_time)) <= 4)::DOUBLE
        + 0.5 * (account_age_days < 30)::DOUBLE AS z
    FROM transaction_events
)
