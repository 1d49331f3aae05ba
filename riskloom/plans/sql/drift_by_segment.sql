-- uses: stored_records, segment_periods, psi
SELECT grp.*, psi.psi, status, reference_rows, current_rows FROM psi
