"""Transaction record schema, supported categorical values and platform table schemas."""

from collections.abc import Mapping

# Supported categorical values. Their order determines the order of the one-hot features.
CURRENCIES = ("PLN", "EUR", "GBP", "USD")
MERCHANT_CATEGORIES = (
    "grocery",
    "electronics",
    "travel",
    "gaming",
    "fashion",
    "utilities",
)
COUNTRIES = ("PL", "DE", "FR", "GB", "US", "ES", "IT")

# Transaction record fields in their published order, mapped to their parsed data types.
RECORD_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "event_time": "timestamp",
    "amount": "double",
    "currency": "string",
    "merchant_category": "string",
    "country": "string",
    "device_trust_score": "double",
    "account_age_days": "int",
    "is_new_device": "boolean",
    "velocity_1h": "int",
    "distance_km": "double",
    "chargeback_history": "int",
    "is_fraud": "int",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
LABEL_FIELD = "is_fraud"
REQUIRED_FIELDS = tuple(field for field in RECORD_FIELDS if field != LABEL_FIELD)

# Lineage columns: a row's position in a source file, a log file or the topic.
FILE_POSITION = ("source_file", "line_no")
LOG_POSITION = ("log_file", "line_no")
TOPIC_POSITION = ("topic_partition", "topic_offset")
ARRIVAL_ORDER = ("received_at", *TOPIC_POSITION)

DEFAULT_MODEL_NAME = "risk-scorer"

# The metrics recorded with every registered model version.
CONFUSION_COUNTS = (
    "true_positive",
    "false_positive",
    "true_negative",
    "false_negative",
)
METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc", *CONFUSION_COUNTS)


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


TABLES = {
    "raw_transactions": {
        "source_file": "string",
        "line_no": "bigint",
        "folder": "string",
        **dict.fromkeys(RECORD_FIELDS, "string"),
    },
    "transaction_messages": {
        "topic_partition": "bigint",
        "topic_offset": "bigint",
        "received_at": "timestamp",
        "message_key": "binary",
        "payload": "binary",
    },
    "scoring_requests": {
        "request_no": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "transaction_events": {
        "transaction_id": "string",
        "customer_token": "string",
        "event_time": "timestamp",
        "amount": "decimal(18,2)",
        "currency": "string",
        "merchant_category": "string",
        "country": "string",
        "device_trust_score": "double",
        "account_age_days": "int",
        "is_new_device": "boolean",
        "velocity_1h": "int",
        "distance_km": "double",
        "chargeback_history": "int",
        "label": "smallint",
        "created_at": "timestamp",
    },
    "model_decisions": {
        "request_id": "string",
        "transaction_id": "string",
        "model_name": "string",
        "model_version": "string",
        "risk_score": "double",
        "decision": "string",
        "decided_at": "timestamp",
    },
    "label_updates": {
        "update_id": "bigint",
        "transaction_id": "string",
        "label": "smallint",
        "labeled_at": "timestamp",
    },
    "model_versions": {
        "model_name": "string",
        "model_version": "string",
        "registered_at": "timestamp",
        "feature_schema_version": "string",
        "feature_names": "array<string>",
        "training_rows": "bigint",
        "data_fingerprint": "string",
        "algorithm": "string",
        "metrics": f"struct<{ddl(dict.fromkeys(METRIC_NAMES, 'double'))}>",
        "artifact": "string",
        "artifact_sha256": "string",
    },
    "model_promotions": {
        "promotion_no": "bigint",
        "model_name": "string",
        "model_version": "string",
        "threshold": "double",
        "promoted_at": "timestamp",
    },
    "training_runs": {
        "run_id": "string",
        "experiment": "string",
        "model_name": "string",
        "model_version": "string",
        "params": "map<string,string>",
        "metrics": "map<string,double>",
        "artifact": "string",
        "logged_at": "timestamp",
    },
    "rollback_incidents": {
        "model_name": "string",
        "from_version": "string",
        "to_version": "string",
        "data_fingerprint": "string",
        "reason": "string",
        "recorded_at": "timestamp",
    },
    "deletion_requests": {
        "deletion_no": "bigint",
        "customer_token": "string",
        "requested_at": "timestamp",
    },
    "erased_transactions": {"transaction_id": "string", "was_stored": "boolean"},
    "http_requests": {
        "finished_at": "timestamp",
        "instance_name": "string",
        "http_method": "string",
        "url_path": "string",
        "status_code": "int",
        "duration_s": "double",
        "model_version": "string",
        "prediction_s": "double",
    },
    "service_logs": {"log_file": "string", "line_no": "bigint", "log_line": "string"},
    "instance_scrapes": {
        "scraped_at": "timestamp",
        "instance_name": "string",
        "is_up": "boolean",
    },
}
