-- uses: featured, registry
-- Every record under every usable version.
scores AS (
    SELECT featured.*, model_name, model_version,
        [model.weights[i] * (x[i] - model.mean[i]) / model.scale[i] FOR i IN range(1, 27)] AS terms,
        1 / (1 + exp(-greatest(least(model.bias + list_sum(terms), 30), -30))) AS score
    FROM featured, versions
    WHERE usable
)
