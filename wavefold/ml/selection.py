"""Model selection across tasks, hyperparameters and splits. The responses are read once for all fits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, desc, first, isnotnull, lit, stack, when

from wavefold.cluster import run_concurrently, create_local_df
from wavefold.functions.moments import weighted_count
from wavefold.ml.binning import learn_bin_edges
from wavefold.ml.cells import WEIGHT_COLUMN
from wavefold.ml.explain import linear_terms
from wavefold.ml.features import summarize_features
from wavefold.ml.metrics import regression_metrics, tree_auc
from wavefold.ml.models import Task, aggregate_to_cells, fit, prepare_training_data
from wavefold.operators.joins import fill_missing_groups
from wavefold.operators.schema import pad_columns, union_tables
from wavefold.operators.split import SPLIT, TEST, TRAIN, held_out_rows, training_rows

# The solver iterates over precomputed sums rather than the data, so extra iterations are cheap.
_CONVERGENCE_PARAMS = {"max_iterations": 2_000, "tolerance": 1e-12}


def compare_tasks(df: DataFrame, tasks: Mapping[str, Task]) -> DataFrame:
    """Return ``model, split, n_rows, constant_rmse, rmse, r2`` for named regression tasks that share a label."""
    features = [name for task in tasks.values() for name in task.features.columns]
    first_task = next(iter(tasks.values()))
    cells = aggregate_to_cells(df, first_task, keep=[SPLIT, *features])

    def fit_and_score(name: str) -> DataFrame:
        return (
            fit(prepare_training_data(cells, tasks[name]))
            .score(cells)
            .withColumn("model", lit(name))
        )

    scored_df = union_tables(run_concurrently(df.sparkSession, fit_and_score, tasks))
    metrics_df = regression_metrics(scored_df, first_task.label, ["model", SPLIT])
    return metrics_df.select("model", SPLIT, "n_rows", "constant_rmse", "rmse", "r2")


def cross_validate_depth(
    df: DataFrame, task: Task, depths: Sequence[int], fold_key: Column, n_folds: int
) -> DataFrame:
    """Cross-validate tree depth for a binary label, returning ``max_depth, fold, n_fit, n_held, auc, mean_auc, chosen``.

    Only the training split is used, and a row's fold is ``fold_key`` modulo ``n_folds``. All folds share one
    encoding but fit their own bins. The depth with the highest mean AUC is chosen; ties go to the smaller depth.
    """
    fold = col("fold")
    data = prepare_training_data(
        training_rows(df).withColumn("fold", (fold_key % n_folds).cast("int")),
        task,
        keep=["fold"],
    )
    sizes = data.cells.agg(
        *(
            weighted_count(when(fold == fold_id, col(WEIGHT_COLUMN)))
            for fold_id in range(n_folds)
        )
    ).first()
    trials = [
        (depth, fold_id, sum(sizes) - sizes[fold_id], sizes[fold_id])
        for depth, fold_id in product(depths, range(n_folds))
    ]

    def score_validation_fold(fold_id: int) -> DataFrame:
        validation_cells = data.encoding.with_inputs(data.cells.filter(fold == fold_id))
        if sizes[fold_id] == sum(sizes):
            return pad_columns(
                validation_cells.limit(0), {"max_depth": "int", "probability": "double"}
            )
        train_cells = data.cells.filter(fold != fold_id)
        edges = learn_bin_edges(
            summarize_features(train_cells, task.features), task.learner.max_bins
        )
        # Splits are chosen greedily, so each shallower tree is a truncation of the deepest one.
        tree = fit(
            replace(data, cells=train_cells, bin_edges=edges), max_depth=max(depths)
        ).predictor
        stack_args = (
            expr for depth in depths for expr in (lit(depth), tree.mean_at(depth))
        )
        scores = stack(lit(len(depths)), *stack_args).alias("max_depth", "probability")
        return tree.route(validation_cells, data.encoding).select("*", scores)

    scored_df = union_tables(
        run_concurrently(df.sparkSession, score_validation_fold, range(n_folds))
    )
    auc_df = tree_auc(scored_df, task.label, ["max_depth", "fold"]).select(
        "max_depth", "fold", "auc"
    )
    # These windows process only one row per depth and fold.
    best_depth = first("max_depth").over(Window.orderBy(desc("mean_auc"), "max_depth"))
    return (
        fill_missing_groups(
            auc_df, trials, "max_depth int, fold int, n_fit bigint, n_held bigint"
        )
        .withColumn("mean_auc", avg("auc").over(Window.partitionBy("max_depth")))
        .withColumn("chosen", isnotnull("mean_auc") & (col("max_depth") == best_depth))
    )


def regularization_path(
    df: DataFrame, task: Task, penalties: Sequence[float]
) -> DataFrame:
    """Return ``penalty, term, coefficient, objective`` for a linear task fitted to convergence at each penalty.

    The result is empty unless the training labels have non-zero variance.
    """
    data = prepare_training_data(training_rows(df), task)

    def fit_with_penalty(penalty: float) -> DataFrame:
        model = fit(data, penalty=penalty, **_CONVERGENCE_PARAMS)
        learner = replace(task.learner, penalty=penalty)
        label_varies = model.predictor and data.moments.label_deviation
        objective = (
            learner.objective(model.predictor.coefficients, data.moments)
            if label_varies
            else None
        )
        return linear_terms(df.sparkSession, model).select(
            lit(float(penalty)).alias("penalty"),
            "term",
            "coefficient",
            lit(objective).cast("double").alias("objective"),
        )

    return union_tables(map(fit_with_penalty, penalties)).filter(isnotnull("objective"))


def walk_forward_validate(
    df: DataFrame, task: Task, test_waves: Sequence[int]
) -> DataFrame:
    """For each test wave, train on all earlier waves and compare the training and test errors.

    Waves with no earlier responses are omitted.
    """
    cells = aggregate_to_cells(df, task, keep=["wave"])
    wave = col("wave")

    def evaluate_wave(test_wave: int) -> tuple:
        split_cells = cells.filter(wave <= test_wave).withColumn(
            SPLIT, when(wave < test_wave, TRAIN).otherwise(TEST)
        )
        scored_df = fit(prepare_training_data(split_cells, task)).score(
            split_cells, unscorable="keep"
        )
        train_metrics, test_metrics = (
            regression_metrics(select_split(scored_df), task.label).first()
            for select_split in (training_rows, held_out_rows)
        )
        counts = (train_metrics.n_rows, test_metrics.n_rows, test_metrics.n_unscored)
        return (
            test_wave,
            *counts,
            test_metrics.mean_actual,
            test_metrics.mean_predicted,
            train_metrics.rmse,
            test_metrics.rmse,
        )

    schema = (
        "test_wave int, n_train bigint, n_scored bigint, n_unseen bigint, "
        "mean_actual double, mean_predicted double, train_rmse double, test_rmse double"
    )
    results = run_concurrently(df.sparkSession, evaluate_wave, test_waves)
    return create_local_df(df.sparkSession, results, schema).filter(col("n_train") > 0)
