-- uses: all_records, reference_period, current_hours, psi
SELECT timezone('UTC', side) AS hour_start, grp.feature, current_rows, psi.psi, status FROM psi
