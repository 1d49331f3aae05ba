-- uses: stored_records, reference_period, current_period, psi
SELECT grp.*, psi.psi, status, reference_rows, current_rows FROM psi
