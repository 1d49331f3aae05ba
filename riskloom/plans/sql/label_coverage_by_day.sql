-- uses: verdicts
SELECT timezone('UTC', event_time)::DATE AS event_date, count(*) AS events,
    count(label) AS labelled_before, count(coalesce(verdict, label)) AS labelled_after,
    count(*) FILTER (verdict <> label) AS overturned, labelled_after / events AS coverage,
    median((epoch_us(labeled_at) - epoch_us(event_time)) / 3600e6) AS median_delay_hours
FROM transaction_events LEFT JOIN verdicts USING (transaction_id)
GROUP BY event_date
