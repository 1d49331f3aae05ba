-- uses: stored_records, featured
SELECT transaction_id, x[1] AS log_amount, x[2] AS device_trust_score, x[3] AS account_age_years,
    x[4] AS hour_sin, x[5] AS hour_cos, x[6] AS velocity_1h, x[7] AS distance_100km,
    x[8] AS chargeback_history, x[9] AS is_new_device,
    x[10] AS merchant_grocery, x[11] AS merchant_electronics, x[12] AS merchant_travel,
    x[13] AS merchant_gaming, x[14] AS merchant_fashion, x[15] AS merchant_utilities,
    x[16] AS country_PL, x[17] AS country_DE, x[18] AS country_FR, x[19] AS country_GB,
    x[20] AS country_US, x[21] AS country_ES, x[22] AS country_IT,
    x[23] AS currency_PLN, x[24] AS currency_EUR, x[25] AS currency_GBP, x[26] AS currency_USD,
    label::DOUBLE AS label
FROM featured
