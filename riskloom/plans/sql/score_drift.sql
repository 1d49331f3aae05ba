-- uses: score_periods, psi
SELECT grp AS model_name, side AS decision_date, count(*) AS decisions,
    avg((decision = 'review')::INT) AS review_rate, psi.psi, status
FROM psi JOIN current_values USING (grp, side)
GROUP BY ALL
