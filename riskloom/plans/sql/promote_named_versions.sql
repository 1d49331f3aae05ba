-- uses: registry
WITH commands AS (
    SELECT promotion_no, model_name, recency, model_version, threshold, data_fingerprint, usable,
        CASE WHEN usable IS NULL THEN 'version_missing'
            WHEN isnan(threshold) OR threshold < 0 OR threshold > 1 THEN 'bad_threshold'
        END AS refusal
    FROM promotions LEFT JOIN versions USING (model_name, model_version)
),
accepted AS (SELECT * FROM commands WHERE refusal IS NULL),
steps AS (
    SELECT c.*,
        (SELECT arg_min(e, e.recency) FROM accepted AS e
            WHERE e.model_name = c.model_name AND e.recency > c.recency) AS earlier,
        (SELECT arg_min(e, e.recency) FROM accepted AS e
            WHERE e.model_name = c.model_name AND e.recency >= c.recency) AS later
    FROM commands AS c
)
SELECT promotion_no, model_name,
    coalesce(refusal, if(earlier.model_version = model_version AND earlier.threshold = threshold,
        'unchanged', 'promoted')) AS outcome,
    earlier.model_version AS version_before, later.model_version AS version_after,
    later.threshold AS threshold_after, later.data_fingerprint AS data_fingerprint,
    coalesce(later.usable, false) AS ready
FROM steps
