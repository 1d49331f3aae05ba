-- uses: version_metrics, registry
version_grades AS (
    SELECT model_name, model_version, decisions, recorded_auc AS baseline_auc,
        roc_auc AS current_auc, recorded_recall AS baseline_recall, recall AS current_recall,
        CASE WHEN recorded_auc - roc_auc >= 0.05 OR recorded_recall - recall >= 0.1 THEN 'critical'
            WHEN recorded_auc > roc_auc OR recorded_recall > recall THEN 'warning'
            ELSE 'stable' END AS status
    FROM version_metrics JOIN versions USING (model_name, model_version)
)
