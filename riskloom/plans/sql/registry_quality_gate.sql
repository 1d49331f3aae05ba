-- uses: registry
SELECT model_name, model_version, recorded_auc AS roc_auc, recorded_recall AS recall,
    if(roc_auc < 0.65, ['roc_auc'], []) || if(recall < 0.25, ['recall'], []) AS failures,
    passed, checksum_ok
FROM versions
