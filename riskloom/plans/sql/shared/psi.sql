-- Compares `reference_values` (grp, value) with `current_values` (grp, side, value).
deciles AS (
    SELECT grp, list_sort(list_distinct([round(q, 9) + 0 FOR q IN quantile_cont(value,
        [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])]))[2:-2] AS cuts
    FROM reference_values
    GROUP BY grp
),
reference_bins AS (
    SELECT grp, 1 + len([cut FOR cut IN cuts IF cut <= round(value, 9)]) AS bin, count(*) AS n
    FROM reference_values JOIN deciles USING (grp)
    GROUP BY ALL
),
current_bins AS (
    SELECT grp, side, 1 + len([cut FOR cut IN cuts IF cut <= round(value, 9)]) AS bin, count(*) AS n
    FROM current_values JOIN deciles USING (grp)
    GROUP BY ALL
),
bins AS (
    SELECT grp, side, bin, cuts, coalesce(a.n, 0) AS reference_n, coalesce(b.n, 0) AS current_n,
        greatest(reference_n / sum(a.n) OVER (PARTITION BY grp, side), 1e-6) AS p,
        greatest(current_n / sum(b.n) OVER (PARTITION BY grp, side), 1e-6) AS q
    FROM (SELECT DISTINCT grp, side FROM current_bins)
    JOIN (SELECT *, unnest(range(1, len(cuts) + 2)) AS bin FROM deciles) USING (grp)
    LEFT JOIN reference_bins AS a USING (grp, bin)
    LEFT JOIN current_bins AS b USING (grp, side, bin)
),
psi AS (
    SELECT grp, side, sum((q - p) * ln(q / p)) AS exact, round(exact, 6) AS psi,
        CASE WHEN exact >= 0.25 THEN 'critical' WHEN exact >= 0.1 THEN 'warning' ELSE 'stable' END
            AS status,
        sum(reference_n)::BIGINT AS reference_rows, sum(current_n)::BIGINT AS current_rows
    FROM bins
    GROUP BY grp, side
)
