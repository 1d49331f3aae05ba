SELECT transaction_id,
    count(*) OVER (PARTITION BY customer_token ORDER BY epoch_us(event_time)
        RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS observed_1h,
    velocity_1h AS reported_1h, observed_1h > velocity_1h AS understated
FROM transaction_events
