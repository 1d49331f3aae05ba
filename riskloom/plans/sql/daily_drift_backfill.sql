-- uses: stored_records, reference_period, current_days, psi
SELECT side AS event_date, grp.feature, current_rows, psi.psi, status FROM psi
