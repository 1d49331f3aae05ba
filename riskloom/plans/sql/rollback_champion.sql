-- uses: registry
SELECT DISTINCT ON (pointers.model_name) pointers.model_name,
    pointers.model_version AS from_version, healthy.model_version AS to_version, healthy.threshold,
    data_fingerprint, to_version IS NOT NULL AS rolled_back
FROM pointers
LEFT JOIN (
    SELECT * FROM promotions JOIN versions USING (model_name, model_version) WHERE usable AND passed
) AS healthy
    ON healthy.model_name = pointers.model_name AND healthy.model_version <> pointers.model_version
ORDER BY healthy.recency
