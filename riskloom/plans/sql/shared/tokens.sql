-- uses: judged
-- HMAC-SHA256 under the made-up secret of the sample data.
key_pads AS (
    SELECT [
        unhex(array_to_string([printf('%02x', xor(ascii(substr('fixture-secret-1', i, 1)), mask))
            FOR i IN range(1, 65)], ''))
        FOR mask IN [54, 92]
    ] AS pads
),
tokens AS (
    SELECT DISTINCT r.customer_id AS customer,
        'psn_' || left(sha256(pads[2] || unhex(sha256(pads[1] || encode(r.customer_id)))), 24)
            AS customer_token
    FROM judged, key_pads
    WHERE r.customer_id <> ''
)
