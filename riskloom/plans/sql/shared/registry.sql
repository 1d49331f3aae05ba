-- uses: published
versions AS (
    SELECT model_versions.*,
        coalesce(artifact_sha256 = sha256(artifact), false) AS checksum_ok,
        checksum_ok AND feature_names IS NOT DISTINCT FROM names AS usable,
        coalesce(metrics.roc_auc, 0) AS recorded_auc,
        coalesce(metrics.recall, 0) AS recorded_recall,
        recorded_auc >= 0.65 AND recorded_recall >= 0.25 AS passed,
        try(json_transform(artifact,
            '{"bias": "DOUBLE", "weights": ["DOUBLE"], "mean": ["DOUBLE"], "scale": ["DOUBLE"]}'))
            AS model
    FROM model_versions, published
),
promotions AS (
    SELECT * REPLACE (coalesce(threshold, 0.5) AS threshold),
        row_number() OVER (PARTITION BY model_name ORDER BY promoted_at DESC, promotion_no DESC)
            AS recency
    FROM model_promotions
),
pointers AS (SELECT * FROM promotions WHERE recency = 1),
champions AS (
    SELECT * FROM pointers JOIN versions USING (model_name, model_version) WHERE usable
)
