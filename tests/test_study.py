"""End-to-end tests that run the study through the CLI, starting from the forms' CSV exports."""

from __future__ import annotations

import random
import re

import pytest

from tests.made_up_data import (
    csv_record,
    make_header_rows,
    random_answers,
    write_tables,
)
from tests.support import (
    assert_same_table,
    compute_expected_result,
    physical_plan,
    run_sql,
    settings,
    collect_sorted_rows,
)
from wavefold.catalog import all_queries
from wavefold.cli import main
from wavefold.plans.cleaning.tables import clean_survey
from wavefold.plans.delivery import whole_study
from wavefold.sources.csv_files import read_csv_folder
from wavefold.sources.tables import read_table
from wavefold.sources.versions import COMPLETION_MARKER, VersionedFolder
from wavefold.study.defaults import WAVE_HEADERS, default_rules
from wavefold.study.forms import FORM_2018, FORMS
from wavefold.study.harmonize import harmonize
from wavefold.study.stages import read_rules, read_waves


def write_export(path, form, columns):
    """Write a form's CSV export with synthetic answers and return its path."""
    rng = random.Random(form.wave)
    answers = [random_answers(rng, form, odd_share=0.03) for _ in range(200)]
    rows = [
        [row[name] for name in columns] for row in (WAVE_HEADERS[form.wave], *answers)
    ]
    path.write_bytes("".join(csv_record(row) + "\n" for row in rows).encode())
    return str(path)


def completed_versions(output):
    return {
        str(marker.parent.relative_to(output)).replace("_versions/", "")
        for marker in output.rglob(COMPLETION_MARKER)
    }


def test_interrupted_study_resumes_from_failed_step(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = str(tmp_path / "data")
    output = tmp_path / "study"
    for form in FORMS:
        export = write_export(tmp_path / f"{form.wave}.csv", form, sorted(form.columns))
        main(["import-wave", str(form.wave), export, data_dir])
    assert run_sql(
        "SELECT count(DISTINCT response_id) AS n FROM survey_2020", data_dir
    )["n"].to_pylist() == [200]

    def simulate_cluster_failure(*_):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(whole_study, "linear_terms", simulate_cluster_failure)
        whole_study.run_salary_study(spark, data_dir, str(output))
    versions_before = completed_versions(output)
    main(
        [
            "run",
            "run_salary_study",
            data_dir,
            "--output",
            str(output),
            "--save",
            str(tmp_path / "scores"),
        ]
    )
    assert "high_pay_tree" in capsys.readouterr().out
    new_versions = {
        "models/elastic_net/current/v000002",
        "coefficients/elastic_net/v000001",
        "scores/elastic_net/v000001",
    }
    assert completed_versions(output) - versions_before == new_versions
    assert VersionedFolder(spark, tmp_path / "scores").read().dropna().count() == 5

    export = read_csv_folder(
        spark, output, clean_survey(spark, data_dir).schema, "cleaned_csv"
    )
    assert_same_table(export, compute_expected_result("export_cleaned_csv", data_dir))
    reports = ["null_profile", "category_counts", "outlier_rows", "describe_numbers"]
    for folder, report in zip(whole_study.PROFILES, reports, strict=True):
        assert_same_table(
            spark.read.parquet(str(output / "profiles" / folder)),
            compute_expected_result(report, data_dir),
        )

    rule_df = spark.sql(
        "SELECT 99L AS rule_id, true AS whole_value, 'C#' AS old_text, '.NET' AS new_text"
    )
    rule_df.write.mode("append").parquet(f"{data_dir}/technology_rules.parquet")
    whole_study.run_salary_study(spark, data_dir, str(output))
    export = read_csv_folder(spark, output, export.schema, "cleaned_csv")
    assert collect_sorted_rows(
        export.filter("technology = 'C#'").select("technology_group").distinct()
    ) == [(".NET",)]


def test_error_reports_missing_column(spark, small_data, tmp_path):
    tables = read_waves(spark, small_data)
    with pytest.raises(ValueError, match="survey_2018 lacks.*'your_level'"):
        harmonize({**tables, FORM_2018: tables[FORM_2018].drop("your_level")})
    csv_path = write_export(
        tmp_path / "2018.csv",
        FORM_2018,
        [name for name in FORM_2018.columns if name != "seniority"],
    )
    with pytest.raises(
        SystemExit, match="2018.csv is refused: missing_columns.*'seniority'"
    ):
        main(["import-wave", "2018", csv_path, str(tmp_path / "data")])


def test_unclosed_quote_quarantines_affected_records(spark, tmp_path, capsys):
    # Synthetic export with an unclosed quote in its second record.
    header = csv_record(list(WAVE_HEADERS[2018].values()))
    cities = ["Aldby", '"Brinvik', "Corford", '"Dunmere, East"', "Elstow"]
    (tmp_path / "2018.csv").write_text(
        "\n".join([header, *(f"16/11/2018,30,M,{city},,,,,,,," for city in cities)])
    )
    for _ in range(2):
        main(
            ["import-wave", "2018", str(tmp_path / "2018.csv"), str(tmp_path / "data")]
        )
        assert "Stored 2 responses, and set 1 aside" in capsys.readouterr().out
        stored_df = read_table(spark, tmp_path / "data", "survey_2018")
        assert collect_sorted_rows(stored_df.select("response_id", "city")) == [
            (1, "Aldby"),
            (3, "Elstow"),
        ]
    [bad_record] = spark.read.parquet(
        str(tmp_path / "data/quarantine/bad_records")
    ).collect()
    assert (bad_record.wave, bad_record.record_no, bad_record.reason) == (
        2018,
        2,
        "bad_quoting",
    )
    assert all(city in bad_record.csv_text for city in cities[1:4])


def test_study_command_runs_end_to_end_from_csv(spark, tmp_path, capsys):
    csv_paths = [
        write_export(tmp_path / f"{form.wave}.csv", form, list(form.columns))
        for form in FORMS
    ]
    with open(csv_paths[0], "a") as file:
        file.write("too,short\n")
    output = tmp_path / "study"
    main(["study", *csv_paths, str(output)])
    assert "gender_tree" in capsys.readouterr().out

    versions_before = completed_versions(output)
    paths_by_wave = {
        form.wave: path for form, path in zip(FORMS, csv_paths, strict=True)
    }
    scores_df = whole_study.run_study_from_csv(
        spark, str(output / "settings"), str(output), paths_by_wave
    ).dropna()
    assert completed_versions(output) == versions_before
    n_exported = spark.read.csv(
        str(output / "cleaned_csv"), header=True, multiLine=True, escape='"'
    ).count()
    assert (
        collect_sorted_rows(scores_df.select("n_records", "n_imported", "n_exported"))
        == [(601, 600, n_exported)] * 5
    )


def test_study_scans_each_wave_once(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "data")
    original_write = whole_study.StudyOutputs.write
    scanned_tables = []

    def write_and_corrupt_inputs(self, name, df):
        scanned_tables.extend(
            re.findall(r"FileScan parquet .*?(survey_\d+)", physical_plan(df))
        )
        original_write(self, name, df)
        for path in tmp_path.glob("data/survey_20*/*.parquet"):
            path.write_bytes(b"unreadable")

    monkeypatch.setattr(whole_study.StudyOutputs, "write", write_and_corrupt_inputs)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert whole_study.run_salary_study(spark, data_dir).count() == 5
    assert sorted(scanned_tables) == [form.table for form in FORMS]


def test_default_settings_match_sample_data(spark, small_data):
    assert default_rules() == read_rules(spark, small_data)
    stored_headers = run_sql("SELECT * FROM wave_headers", small_data).to_pylist()
    assert sorted(make_header_rows(), key=str) == sorted(stored_headers, key=str)


def test_cli_lists_all_queries(capsys):
    main(["list"])
    listed_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    }
    assert listed_names == set(all_queries())


def test_cli_rejects_output_option_for_query_without_output(small_data, capsys):
    with pytest.raises(SystemExit):
        main(["run", "pay_bands", small_data, "--output", "somewhere"])
    assert "--save" in capsys.readouterr().err
