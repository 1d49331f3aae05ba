-- uses: version_metrics
SELECT * EXCLUDE (decisions) FROM version_metrics
