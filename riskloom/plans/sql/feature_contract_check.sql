-- uses: published
SELECT model_name, model_version, feature_schema_version = 'transaction-risk-v1' AS schema_matches,
    [name FOR name IN names IF NOT list_contains(feature_names, name)] AS missing,
    [name FOR name IN feature_names IF list_contains(names, name) IS NOT TRUE] AS unexpected,
    [i FOR i IN range(1, 28) IF names[i:i] IS DISTINCT FROM feature_names[i:i]][1]::INT
        AS first_difference,
    schema_matches AND feature_names IS NOT DISTINCT FROM names AS compatible
FROM model_versions, published
