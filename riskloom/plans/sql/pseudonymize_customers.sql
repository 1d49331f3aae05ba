-- uses: delivered, tokens
SELECT source_file, line_no, sent[1] AS transaction_id, customer_token
FROM delivered LEFT JOIN tokens ON customer = r.customer_id
