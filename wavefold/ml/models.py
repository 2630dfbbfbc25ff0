"""Train, apply, save and load models.

``prepare_training_data`` aggregates the responses into a small checkpoint of cells. ``fit`` reads only the
training cells, so hyperparameter tuning needs no further pass over the responses.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, when

from wavefold.cluster import checkpoint
from wavefold.functions.expressions import all_of
from wavefold.functions.numbers import indicator
from wavefold.ml.binning import BinEdges, apply_bins, learn_bin_edges
from wavefold.ml.cells import collapse_to_moment_cells, count_cells, has_cell_weights
from wavefold.ml.encoding import INPUTS_COLUMN, Encoding, Feature, learn_encoding
from wavefold.ml.features import FeatureSet, summarize_features
from wavefold.ml.linear import ElasticNet, FittedLinearModel, Moments
from wavefold.ml.trees import FittedTree, Node, Tree
from wavefold.operators.split import SPLIT, training_rows
from wavefold.sources.versions import VersionedFolder

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Task:
    """The label column, features and learner for a prediction task. A ``binary`` label is 0.0 or 1.0."""

    label: str
    features: FeatureSet
    learner: Tree | ElasticNet
    binary: bool = False

    def __post_init__(self) -> None:
        self.features.refuse_labels(self.label)


@dataclass(frozen=True)
class PreparedData:
    """A task's cells, with the encoding and bin edges fitted on the training split."""

    task: Task
    cells: DataFrame
    encoding: Encoding
    bin_edges: BinEdges

    @cached_property
    def moments(self) -> Moments:
        """Sufficient statistics of the training cells for a linear model, computed once and reused across fits."""
        return Moments.of(training_rows(self.cells), self.encoding, self.task.label)


@dataclass(frozen=True)
class Model:
    """A fitted predictor and its encoding. With no training rows, the predictor is None and no row is scored."""

    encoding: Encoding
    predictor: FittedTree | FittedLinearModel | None
    binary: bool

    def score(
        self,
        df: DataFrame,
        unscorable: Literal["skip", "keep"] = "skip",
        only_if: Column | None = None,
    ) -> DataFrame:
        """Add ``prediction``, and ``probability`` for a binary label, to rows, cells or a stream.

        Rows that cannot be scored, or that fail ``only_if``, are skipped or kept with null scores.
        """
        output_column = "probability" if self.binary else "prediction"
        conditions = [
            isnotnull(get(INPUTS_COLUMN, index))
            for index in range(len(self.encoding.columns))
        ]
        is_scorable = all_of(conditions if only_if is None else [only_if, *conditions])
        scored_df = self.encoding.with_inputs(df)
        if self.predictor is None:
            scored_df = scored_df.withColumn(output_column, lit(None).cast("double"))
            is_scorable = lit(False)
        else:
            scored_df = self.predictor.predict(scored_df, self.encoding, output_column)

        if unscorable == "skip":
            scored_df = scored_df.filter(is_scorable)
        else:
            scored_df = scored_df.withColumn(
                output_column, when(is_scorable, col(output_column))
            )
        if self.binary:
            scored_df = scored_df.withColumn(
                "prediction", indicator(col(output_column) > 0.5)
            )
        return scored_df.drop(INPUTS_COLUMN)

    def save(self, spark: SparkSession, path: str, note: str = "") -> None:
        """Replace the model at ``path``, writing a single JSON file that includes the labels and scales."""
        with VersionedFolder(spark, path).new_version(note) as version:
            (version / MODEL_FILE).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load the model most recently saved at ``path``."""
        payload = json.loads(
            (VersionedFolder(spark, path).current() / MODEL_FILE).read_text()
        )
        encoding, predictor = payload["encoding"], payload["predictor"]
        encoding["features"] = [Feature(*feature) for feature in encoding["features"]]
        if predictor and "nodes" in predictor:
            predictor = FittedTree([Node(*node) for node in predictor["nodes"]])
        elif predictor:
            predictor = FittedLinearModel(**predictor)
        return cls(Encoding(**encoding), predictor, payload["binary"])


def aggregate_to_cells(df: DataFrame, task: Task, keep: Sequence[str]) -> DataFrame:
    """Aggregate rows into the task's cells and checkpoint them. ``keep`` lists additional grouping columns."""
    keys = list(dict.fromkeys([*keep, *task.features.columns]))
    return checkpoint(
        count_cells(df, [*keys, task.label])
        if task.binary
        else collapse_to_moment_cells(df, keys, task.label)
    )


def prepare_training_data(
    df: DataFrame, task: Task, keep: Sequence[str] = ()
) -> PreparedData:
    """Aggregate, encode and bin rows or cells with a ``split`` column, fitting on the training split only.

    The ``keep`` columns are retained on the cells for per-group metrics.
    """
    if not has_cell_weights(df) and not task.features.continuous:
        df = aggregate_to_cells(df, task, [SPLIT, *keep])
    summary = summarize_features(df, task.features)
    edges = (
        learn_bin_edges(summary, task.learner.max_bins)
        if isinstance(task.learner, Tree)
        else {}
    )
    if not has_cell_weights(df):
        # A continuous feature makes nearly every row distinct until it is binned, which requires a second pass.
        df = aggregate_to_cells(apply_bins(df, edges), task, [SPLIT, *keep])
    return PreparedData(task, df, learn_encoding(summary), edges)


def fit(data: PreparedData, **params: float) -> Model:
    """Fit the task's learner on the training cells. ``params`` override hyperparameters such as depth or penalty."""
    task, encoding = data.task, data.encoding
    if encoding.n_rows == 0:
        return Model(encoding, None, task.binary)
    learner = replace(task.learner, **params)
    if isinstance(learner, Tree):
        tree = learner.fit(
            training_rows(data.cells), task.label, encoding, data.bin_edges
        )
        return Model(encoding, tree, task.binary)
    return Model(encoding, learner.fit(data.moments), task.binary)


def train(df: DataFrame, task: Task) -> Model:
    """Run ``prepare_training_data`` and ``fit``, for callers that do not need the test split's cells."""
    return fit(prepare_training_data(training_rows(df), task))
