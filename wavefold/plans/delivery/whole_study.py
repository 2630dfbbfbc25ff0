"""Restartable end-to-end study pipeline: CSV export, data profiles, four models and their metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wavefold.cluster import run_concurrently, new_scratch_path
from wavefold.ml.explain import linear_terms
from wavefold.ml.linear import ElasticNet
from wavefold.ml.metrics import regression_metrics, tree_auc
from wavefold.ml.models import Task, aggregate_to_cells, fit, prepare_training_data
from wavefold.operators.schema import union_tables
from wavefold.operators.split import SPLIT, TEST, TRAIN, filter_split
from wavefold.plans.cleaning.audits import outliers_of
from wavefold.plans.profiles.quality import (
    categories_by_stage,
    nulls_by_stage,
    numbers_by_stage,
)
from wavefold.sources.csv_files import write_csv_folder
from wavefold.sources.storage import StoragePath
from wavefold.sources.tables import table_path
from wavefold.sources.versions import VersionedFolder
from wavefold.study.cleaning import clean, group_technologies, filter_to_cohort
from wavefold.study.forms import FORMS
from wavefold.study.importing import (
    read_export_records,
    write_wave_tables,
    wave_table_folder,
)
from wavefold.study.stages import (
    EXPORTS_TABLE,
    HEADERS_TABLE,
    RULES_TABLE,
    harmonized_rows,
    read_headers,
    read_rules,
    with_split,
)
from wavefold.study.tasks import HIGH_PAY_TREE_TASK, PAY_FEATURES, PAY_TREE_TASK, TASKS

log = logging.getLogger(__name__)

PROFILES = {
    "null_counts": nulls_by_stage,
    "category_counts": categories_by_stage,
    "outliers": outliers_of,
    "number_summaries": numbers_by_stage,
}

# Evaluation split and reported metrics for each model.
SCORES = {
    "gender_tree": (TEST, ["auc"]),
    "high_pay_tree": (TEST, ["auc"]),
    "elastic_net": (TRAIN, ["rmse", "r2"]),
    "pay_tree": (TEST, ["r2"]),
}
SCORE_SCHEMA = (
    "model string, metric string, split string, n_rows bigint, metric_value double"
)


@dataclass(frozen=True)
class StudyOutputs:
    """The study's output directory. Each output records its input file signature, ``made_from``."""

    spark: SparkSession
    root: str
    made_from: str

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder for the named output."""
        return VersionedFolder(self.spark, self.root, name)

    def is_due(self, name: str) -> bool:
        """Return whether an output is missing, incomplete or built from different inputs."""
        is_stale = self.folder(name).note() != self.made_from
        log.info("%s is %s.", name, "due" if is_stale else "up to date")
        return is_stale

    def write(self, name: str, table: DataFrame) -> None:
        """Overwrite the named output with ``table``."""
        self.folder(name).write(table, self.made_from)


def run_salary_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study on the raw waves, write the results to ``output`` and return the model metrics.

    Writes ``harmonized``, ``cleaned_csv``, ``profiles/*``, ``models/*``, ``coefficients/*`` and ``scores/*``.
    A restart recomputes only the outputs that are incomplete or whose inputs have changed.
    """
    tables = [*(form.table for form in FORMS), RULES_TABLE]
    signature = _input_signature(spark, (table_path(data_dir, name) for name in tables))
    return _run_pipeline(
        StudyOutputs(spark, output or new_scratch_path(spark, "study"), signature),
        data_dir,
        data_dir,
    )


def run_study_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_files: Mapping[int, str] | None = None,
) -> DataFrame:
    """Run the study on the forms' CSV exports and return the model metrics with record counts.

    Reads ``csv_files`` (one path per wave) if given, otherwise the ``wave_exports`` table. Imported and quarantined
    records are written to ``<output>/waves``. Other outputs and restart behavior match ``run_salary_study``.
    ``n_records`` counts all records, ``n_imported`` the valid ones and ``n_exported`` those left after cleaning.
    """
    output = output or new_scratch_path(spark, "study")
    waves_dir = f"{output}/waves"
    exports = (
        [table_path(data_dir, EXPORTS_TABLE)]
        if csv_files is None
        else map(csv_files.get, sorted(csv_files))
    )
    csv_signature = f"{sorted(csv_files or ())}\n" + _input_signature(
        spark, [*exports, table_path(data_dir, HEADERS_TABLE)]
    )
    if any(
        wave_table_folder(spark, waves_dir, form).note() != csv_signature
        for form in FORMS
    ):
        records = read_export_records(spark, data_dir, csv_files)
        write_wave_tables(
            records, read_headers(spark, data_dir), waves_dir, note=csv_signature
        )

    outputs = StudyOutputs(
        spark,
        output,
        f"{csv_signature}\n{_input_signature(spark, [table_path(data_dir, RULES_TABLE)])}",
    )
    metrics = _run_pipeline(outputs, waves_dir, data_dir)
    harmonized = outputs.folder("harmonized").read()
    tables = (
        spark.read.parquet(f"{waves_dir}/quarantine/bad_records"),
        harmonized,
        clean(harmonized),
    )
    n_bad, n_imported, n_exported = run_concurrently(
        spark, lambda df: df.count(), tables
    )
    counts = {
        "n_records": n_bad + n_imported,
        "n_imported": n_imported,
        "n_exported": n_exported,
    }
    return metrics.withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
    )


def _input_signature(spark: SparkSession, paths: Iterable[str]) -> str:
    return "\n".join(StoragePath(spark, path).signature() for path in paths)


def _run_pipeline(outputs: StudyOutputs, waves_dir: str, data_dir: str) -> DataFrame:
    """Parse the raw waves once, then run each step on only the harmonized columns it needs."""
    spark = outputs.spark
    if outputs.is_due("harmonized"):
        outputs.write("harmonized", harmonized_rows(spark, waves_dir))
    harmonized = outputs.folder("harmonized").read()
    cleaned = clean(harmonized)
    cohort = with_split(filter_to_cohort(cleaned))
    steps = [
        partial(_train_gender_model, outputs, cohort),
        partial(_train_pay_models, outputs, cohort),
        partial(
            _export_cleaned_csv,
            outputs,
            group_technologies(cleaned, read_rules(spark, data_dir)),
        ),
        *(partial(_write_profile, outputs, name, harmonized) for name in PROFILES),
    ]
    run_concurrently(spark, lambda step: step(), steps)
    return union_tables(
        outputs.folder(f"scores/{name}").read(SCORE_SCHEMA) for name in TASKS
    )


def _export_cleaned_csv(outputs: StudyOutputs, cleaned: DataFrame) -> None:
    if outputs.is_due("cleaned_csv"):
        write_csv_folder(cleaned, outputs.root, "cleaned_csv", outputs.made_from)


def _write_profile(outputs: StudyOutputs, name: str, harmonized: DataFrame) -> None:
    if outputs.is_due(f"profiles/{name}"):
        outputs.write(f"profiles/{name}", PROFILES[name](harmonized))


def _train_gender_model(outputs: StudyOutputs, cohort: DataFrame) -> None:
    if outputs.is_due("scores/gender_tree"):
        _train_and_score(outputs, cohort, "gender_tree")


def _train_pay_models(outputs: StudyOutputs, cohort: DataFrame) -> None:
    """Train the missing or stale pay models. They share features, so the cohort is aggregated only once."""
    pending = [
        name
        for name, task in TASKS.items()
        if task.features == PAY_FEATURES and outputs.is_due(f"scores/{name}")
    ]
    if pending:
        cells = aggregate_to_cells(
            cohort, PAY_TREE_TASK, keep=[SPLIT, HIGH_PAY_TREE_TASK.label]
        )
        run_concurrently(
            outputs.spark, lambda name: _train_and_score(outputs, cells, name), pending
        )


def _train_and_score(outputs: StudyOutputs, rows: DataFrame, name: str) -> None:
    """Train, save and evaluate a model. Metrics are written last to mark the model and coefficients as complete."""
    data = prepare_training_data(rows, TASKS[name])
    model = fit(data)
    model.save(outputs.spark, f"{outputs.root}/models/{name}", outputs.made_from)
    if isinstance(data.task.learner, ElasticNet):
        outputs.write(f"coefficients/{name}", linear_terms(outputs.spark, model))
    outputs.write(f"scores/{name}", _scores(name, data.task, model.score(data.cells)))


def _scores(name: str, task: Task, predictions: DataFrame) -> DataFrame:
    split, metric_names = SCORES[name]
    eval_df = filter_split(predictions, split)
    if task.binary:
        metrics = tree_auc(eval_df, task.label).withColumn(
            "n_rows", col("n_positive") + col("n_negative")
        )
    else:
        metrics = regression_metrics(eval_df, task.label)
    return metrics.unpivot("n_rows", metric_names, "metric", "metric_value").select(
        lit(name).alias("model"),
        "metric",
        lit(split).alias(SPLIT),
        "n_rows",
        "metric_value",
    )
