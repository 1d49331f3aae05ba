SELECT count(*) AS events, count(*) - count(label) AS unlabelled,
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    avg(label) AS fraud_rate,
    count(label) / nullif(2 * positives, 0) AS positive_weight,
    count(label) / nullif(2 * negatives, 0) AS negative_weight,
    greatest(negatives, 1) / greatest(positives, 1) AS positive_scale,
    events > 0 AND unlabelled = 0 AS labels_complete, count(DISTINCT label) = 2 AS trainable
FROM transaction_events
