"""Features and labels for model training."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import exports
from riskloom.operators import features
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.sources.data_folder import read_table
from riskloom.workspace import new_run_dir


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_events")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the feature table: 26 features and the label for every stored event."""
    return exports.export_features(
        _read_events(spark, data_dir), new_run_dir(spark, "features")
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, scale, minimum and maximum over all stored events."""
    return features.scaling_stats(_read_events(spark, data_dir))


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly deciles of the numeric features."""
    return features.monthly_deciles(_read_events(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels in the event store and derive class weights."""
    return features.label_balance(_read_events(spark, data_dir))


def train_test_split(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Assign each labelled event to the train or test split."""
    split = features.split_labelled(
        _read_events(spark, data_dir), settings.seed, settings.test_ratio
    )
    return split.select("transaction_id", "bucket", "split", "label")
