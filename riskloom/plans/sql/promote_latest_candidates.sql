-- uses: registry
SELECT model_name, newest.model_version AS candidate_version,
    CASE WHEN pointers.model_version = candidate_version THEN 'unchanged'
        WHEN NOT usable THEN 'unusable' WHEN NOT passed THEN 'gate_failed'
        ELSE 'promoted' END AS outcome,
    if(outcome = 'promoted', candidate_version, pointers.model_version) AS pointer_version,
    if(outcome = 'promoted', 0.5, threshold) AS threshold
FROM (
    SELECT DISTINCT ON (model_name) * FROM versions ORDER BY registered_at DESC, model_version DESC
) AS newest
LEFT JOIN pointers USING (model_name)
