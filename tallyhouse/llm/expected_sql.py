"""Reference DuckDB SQL that computes the expected results of selected corpus queries."""

from importlib.resources import files

BENCHMARK_CONTAMINATION = (
    files(__package__).joinpath("sql/benchmark_contamination.sql").read_text()
)
WARC_ROUND_TRIP = files(__package__).joinpath("sql/warc_round_trip.sql").read_text()
