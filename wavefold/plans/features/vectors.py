"""Category indexing and feature vector assembly."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wavefold.ml.encoding import encode_rows, learn_encoding
from wavefold.ml.features import FeatureSet, summarize_features
from wavefold.operators.dictionaries import build_dictionaries, encode_sparse
from wavefold.operators.profile import preview
from wavefold.operators.split import SPLIT, training_rows
from wavefold.study.cleaning import filter_to_cohort
from wavefold.study.forms import RESPONSE_KEY
from wavefold.study.stages import grouped_rows, split_rows, with_split
from wavefold.study.tasks import (
    CATEGORIES,
    FREE_TEXT_CATEGORIES,
    GENDER_TREE_TASK,
    PAY_FEATURES,
)

log = logging.getLogger(__name__)


def pay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled and scaled vectors for predicting pay from seniority, company, gender, age and experience."""
    return _build_feature_vectors(
        split_rows(spark, data_dir), PAY_FEATURES, ["total_comp", "high_pay"]
    )


def gender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled and scaled vectors for predicting gender from seniority, company, age, experience and pay."""
    return _build_feature_vectors(
        split_rows(spark, data_dir), GENDER_TREE_TASK.features, [GENDER_TREE_TASK.label]
    )


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of ``pay_features`` by wave and ID, encoding only those rows."""
    df = split_rows(spark, data_dir).select(*RESPONSE_KEY, SPLIT, *PAY_FEATURES.columns)
    encoding = learn_encoding(summarize_features(df, PAY_FEATURES))
    return preview(encoding.known_rows(df), RESPONSE_KEY).select(
        "row_no",
        *RESPONSE_KEY,
        encoding.vector().alias("features"),
        encoding.vector(scaled=True).alias("scaled_features"),
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the three categorical features and two free-text columns by training frequency."""
    train_df = training_rows(_split_with_technology_groups(spark, data_dir))
    return build_dictionaries(train_df, [*CATEGORIES, *FREE_TEXT_CATEGORIES])


def one_hot_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode job title and technology into a single sparse vector, regardless of cardinality."""
    df = _split_with_technology_groups(spark, data_dir).select(
        *RESPONSE_KEY, SPLIT, *FREE_TEXT_CATEGORIES
    )
    dictionaries = build_dictionaries(training_rows(df), FREE_TEXT_CATEGORIES)
    return encode_sparse(df, dictionaries, FREE_TEXT_CATEGORIES, RESPONSE_KEY).drop(
        *FREE_TEXT_CATEGORIES
    )


def _split_with_technology_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(filter_to_cohort(grouped_rows(spark, data_dir)))


def _build_feature_vectors(
    df: DataFrame, features: FeatureSet, labels: list[str]
) -> DataFrame:
    """Encode rows as vectors. Feature names and the skipped row count are logged and stored as column metadata."""
    features.refuse_labels(*labels)
    encoded = encode_rows(df, features)
    log.info("Features in order: %s", encoded.encoding.names)
    log.info(
        "Skipped %d test rows with a label that no training row has.", encoded.n_skipped
    )
    features_df = encoded.rows.withMetadata(
        "features", {"names": encoded.encoding.names, "n_skipped": encoded.n_skipped}
    )
    return features_df.select(
        *RESPONSE_KEY, SPLIT, *labels, "features", "scaled_features"
    )
