-- `records` with their features `x`, and again with one row per feature.
codes AS (
    SELECT ['grocery', 'electronics', 'travel', 'gaming', 'fashion', 'utilities'] AS categories,
        ['PL', 'DE', 'FR', 'GB', 'US', 'ES', 'IT'] AS countries,
        ['PLN', 'EUR', 'GBP', 'USD'] AS currencies
),
featured AS (
    SELECT records.*, timezone('UTC', event_time) AS utc,
        [ln(1 + amount::DOUBLE), device_trust_score, least(account_age_days / 365, 20),
            round(sin(2 * pi() * hour(utc) / 24), 12), round(cos(2 * pi() * hour(utc) / 24), 12),
            least(velocity_1h / 20, 10), least(distance_km / 100, 100),
            least(chargeback_history, 20), is_new_device::DOUBLE]
        || [(merchant_category = code)::DOUBLE FOR code IN categories]
        || [(country = code)::DOUBLE FOR code IN countries]
        || [(currency = code)::DOUBLE FOR code IN currencies] AS x
    FROM records, codes
),
-- uses: published
feature_values AS (
    SELECT featured.* EXCLUDE (x), generate_subscripts(x, 1)::INT AS position,
        unnest(published.names) AS feature, unnest(x) AS value
    FROM featured, published
)
