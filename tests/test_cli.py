"""End-to-end CLI tests, from file ingestion to reporting. The input data is synthetic."""

import pyarrow.parquet as pq
import pytest

from limnostar.cli import main
from tests.support import write_files

FILES = {
    "first/a.csv": "CUC,Punto muestreo,Parámetro,Otros\nc1,p1,pH,7\n",
    "second/b.csv": 'Otros,Parámetro,CUC,Punto muestreo\n"8,5",pH,c2,p1\n',
}


def test_builds_appends_to_and_queries_star_schema(spark, tmp_path, capsys):
    write_files(tmp_path, FILES)
    data_dir = f"{tmp_path}/data"
    main(["etl", f"{tmp_path}/first", f"{tmp_path}/json"])
    main(["import-json", f"{tmp_path}/json", data_dir])
    main(["import-csv", f"{tmp_path}/second", data_dir])
    main(["append", data_dir])
    main(["append", data_dir])

    main(["--save", f"{tmp_path}/summary", "run", "parameter_summary", data_dir])
    (summary,) = pq.read_table(tmp_path / "summary").to_pylist()
    assert (summary["n_registros"], summary["promedio"]) == (2, 7.75)

    main(["sql", data_dir, "SELECT concat(count(*), ' point') FROM puntos"])
    assert "1 point" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="already holds a star"):
        main(["import-json", f"{tmp_path}/json", data_dir])


def test_run_accepts_job_options_as_flags(spark, odd_data, output):
    main(["--save", output, "run", "preview_readings", odd_data, "--size", "3"])
    assert pq.read_table(output).num_rows == 3


def test_run_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "Group stored points that are one site" in " ".join(
        capsys.readouterr().out.split()
    )
