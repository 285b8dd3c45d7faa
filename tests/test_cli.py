from tallyhouse.cli import main
from tallyhouse.feed import HEADER
from tests.support import (
    make_csv_text,
    write_landing_files,
    make_csv_line,
    collect_sorted_rows,
)


def test_register_run_query_and_export(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    files = {
        "sales_day_1.csv": make_csv_text(make_csv_line("a", price="2.50"), "TOTAL"),
        "till.csv": make_csv_text(make_csv_line("b", "Jan 2 2026 9:00 am")),
    }
    main(["register", warehouse, "till", HEADER])
    main(
        [
            "run",
            warehouse,
            write_landing_files(tmp_path / "in", files),
            "--free-form",
            "MDY",
        ]
    )
    assert "TOTAL" in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    main(["sql", warehouse, "SELECT * FROM vw_reconciliation", "--output", output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(3, 2, 1, 0, 0)]

    main(["back-out", warehouse, "sales_day_1.csv"])
    main(["export", warehouse, str(tmp_path / "out")])
    assert [path.read_text() for path in (tmp_path / "out").glob("*.*")] == [
        make_csv_text("b,2026-01-02T09:00:00,north,A,MUG,1,1.00")
    ]


def test_named_query_runs_on_snapshot(spark, data_dir, capsys):
    main(["query", str(data_dir / "sf0.001"), "error_reason_counts"])
    assert "INVALID_PRICE" in capsys.readouterr().out
