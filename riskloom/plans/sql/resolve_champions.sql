-- uses: registry
SELECT model_name, model_version, threshold, promoted_at,
    CASE WHEN promoted_at IS NULL THEN 'not_promoted'
        WHEN artifact IS NULL THEN 'version_missing'
        WHEN coalesce(artifact_sha256, '') = '' THEN 'checksum_missing'
        WHEN NOT checksum_ok THEN 'checksum_mismatch'
        WHEN NOT usable THEN 'feature_mismatch'
        ELSE 'ready' END AS status,
    data_fingerprint,
    (SELECT count(*) FROM model_versions AS v WHERE v.model_name = known.model_name) AS versions
FROM (SELECT model_name FROM model_versions UNION SELECT model_name FROM model_promotions) AS known
LEFT JOIN pointers USING (model_name)
LEFT JOIN versions USING (model_name, model_version)
