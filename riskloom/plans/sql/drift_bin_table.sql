-- uses: stored_records, reference_period, current_period, psi
SELECT grp.feature, bin::INT AS bin, cuts[bin - 1] AS lower_edge, cuts[bin] AS upper_edge,
    reference_n AS reference_rows, current_n AS current_rows,
    round((q - p) * ln(q / p), 9) AS contribution
FROM bins
