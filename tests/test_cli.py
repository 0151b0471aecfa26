import csv
import json
import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from airledger.cli import JOBS, main
from airledger.plans.views import register_views
from airledger.sources import exports
from airledger.sources.warehouse import Warehouse
from tests import builders


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_documentation_lists_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(JOBS)


def test_loaded_warehouse_can_be_queried_and_exported(spark, tmp_path, capsys):
    landing_dir = builders.write_files(
        tmp_path / "zone",
        {"totals/a.csv": ["Title", '," ""A"", Rep."', "2000,1", "2001,2"]},
    )
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = tmp_path / "output"
    main(["run", "load_national_totals", landing_dir, "--warehouse", warehouse_dir])
    assert '"A", Rep.' in capsys.readouterr().out

    export_args = [
        "run",
        "linear_forecast",
        warehouse_dir,
        "--set",
        "years=1",
        "--output",
        str(output_dir),
        "--format",
        "csv",
    ]
    main(export_args)
    rows = [
        row
        for file in output_dir.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    forecasts = [
        (row["country_name"], row["forecast_year"], row["forecast_mtco2"])
        for row in rows
    ]
    assert forecasts == [(' "A", Rep.', "2002", "3.0")]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(export_args)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="No table national_totals"):
        main(["run", "top_emitters", str(tmp_path)])


def test_unknown_job_parameter_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_emitters", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err


@pytest.mark.parametrize("replace, mode", [(False, "append"), (True, "overwrite")])
def test_jdbc_export_limits_connections(replace, mode):
    mock_df = Mock()
    exports.to_database(
        mock_df, "jdbc:example", "facts", replace, connections=2, batch_size=50
    )
    mock_df.write.jdbc.assert_called_once_with(
        "jdbc:example", "facts", mode, {"numPartitions": "2", "batchsize": "50"}
    )


@pytest.mark.parametrize("flags", [[], ["--replace"]])
def test_jdbc_export_overwrites_only_with_replace_flag(
    spark, tables, monkeypatch, flags
):
    monkeypatch.setattr(exports, "to_database", mock_export := Mock())
    main(
        [
            "run",
            "stg_national_totals",
            tables(),
            "--database",
            "jdbc:example",
            "totals",
            *flags,
        ]
    )
    assert mock_export.call_args.args[1:] == ("jdbc:example", "totals")
    assert mock_export.call_args.kwargs == {"replace": bool(flags)}


def test_sql_queries_raw_tables_models_and_materialized_tables(spark, tables, capsys):
    data_dir = tables(
        national_totals=[
            (2000, "Alpha", 1.0),
            (2000, "Alpha", 2.0),
            (2000, "Alpha", None),
        ]
    )
    counts_query = """
        SELECT (SELECT count(*) FROM national_totals) || '/' || (SELECT count(*) FROM stg_national_totals)
            || '/' || (SELECT count(*) FROM fct_country_year) AS counts
    """
    main(["sql", data_dir, counts_query])
    assert "3/2/1" in capsys.readouterr().out

    Warehouse(spark, data_dir).replace("fct_country_year", spark.range(7))
    main(["sql", data_dir, counts_query])
    assert "3/2/7" in capsys.readouterr().out


def test_register_views_skips_models_with_missing_inputs(spark, tmp_path, warehouse):
    landing_dir = builders.write_files(
        tmp_path / "zone", {"totals/a.csv": ["Title", ",Alpha", "2000,1"]}
    )
    JOBS["load_national_totals"](spark, landing_dir, warehouse.folder.location)
    assert register_views(spark, warehouse.folder.location) == [
        "national_totals",
        "stg_national_totals",
    ]


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, warehouse, capsys
):
    for _ in range(3):
        warehouse.append("numbers", spark.range(400))
    main(["tables", warehouse.folder.location])
    assert capsys.readouterr().out.split() == ["numbers", "1,200", "rows"]

    main(["compact", warehouse.folder.location, "numbers"])
    main(["tables", warehouse.folder.location])
    table_line, *unreferenced_lines = capsys.readouterr().out.splitlines()
    assert "1,200 rows" in table_line and len(unreferenced_lines) == 3
    (file,) = warehouse.read("numbers").inputFiles()
    assert not any(file.split("/")[-2] in line for line in unreferenced_lines)


def test_quality_checks_run_on_models_and_violations_fail_the_run(spark, tables):
    data_dir = tables(national_totals=[(2000, "Alpha", 1.0), (2000, "Alpha", 2.0)])

    def check_unique(model):
        keys = json.dumps({model: ["country_name", "emission_year"]})
        main(
            [
                "run",
                "check_unique",
                data_dir,
                "--set",
                f"keys={keys}",
                "--fail-if",
                "true",
            ]
        )

    check_unique("fct_country_year")
    with pytest.raises(SystemExit, match="1 rows meet"):
        check_unique("stg_national_totals")
    violations_df = JOBS["check_not_null"](
        spark, data_dir, "fct_country_year", ["country_name", "iso3"]
    )
    assert violations_df.collect() == [("Alpha", None, "iso3")]
