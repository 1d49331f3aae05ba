published AS (
    SELECT ['log_amount', 'device_trust_score', 'account_age_years', 'hour_sin', 'hour_cos',
        'velocity_1h', 'distance_100km', 'chargeback_history', 'is_new_device',
        'merchant_grocery', 'merchant_electronics', 'merchant_travel', 'merchant_gaming',
        'merchant_fashion', 'merchant_utilities',
        'country_PL', 'country_DE', 'country_FR', 'country_GB', 'country_US', 'country_ES',
        'country_IT', 'currency_PLN', 'currency_EUR', 'currency_GBP', 'currency_USD'] AS names
)
