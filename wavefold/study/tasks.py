"""Feature sets and task definitions for the study's four models."""

from __future__ import annotations

from wavefold.ml.features import FeatureSet
from wavefold.ml.linear import ElasticNet
from wavefold.ml.models import Task
from wavefold.ml.trees import Tree

BINARY_LABELS = ("high_pay", "is_male")
CATEGORIES = ("seniority", "company_size", "company_type")
FREE_TEXT_CATEGORIES = ("job_title", "technology_group")

# These numeric features have no missing values in the cohort, so the models need no imputation.
PAY_FEATURES = FeatureSet(CATEGORIES, ("is_male", "age", "experience_years"))
GENDER_FEATURES = FeatureSet(
    CATEGORIES, ("age", "experience_years", "total_comp"), continuous=True
)

GENDER_TREE_TASK = Task("is_male", GENDER_FEATURES, Tree(max_depth=10), binary=True)
HIGH_PAY_TREE_TASK = Task("high_pay", PAY_FEATURES, Tree(max_depth=5), binary=True)
PAY_ELASTIC_NET_TASK = Task(
    "total_comp", PAY_FEATURES, ElasticNet(penalty=0.3, l1_share=0.8, max_iterations=10)
)
PAY_TREE_TASK = Task("total_comp", PAY_FEATURES, Tree(max_depth=5))

TASKS = {
    "gender_tree": GENDER_TREE_TASK,
    "high_pay_tree": HIGH_PAY_TREE_TASK,
    "elastic_net": PAY_ELASTIC_NET_TASK,
    "pay_tree": PAY_TREE_TASK,
}
