"""Tests for per-file overhead when scanning many small files."""

from unittest.mock import patch

from tallyhouse.sources.landing import scan_files
from tallyhouse.sources.text_files import write_text_files
from tests.support import make_df, collect_sorted_rows


def test_scan_avoids_per_file_jvm_calls(spark, tmp_path):
    names = [f"día [{n}]\\{{a,b}}\n*.csv" for n in range(200)]
    rows = [(name, f"header {n}") for n, name in enumerate(names)]
    write_text_files(
        make_df(spark, "file_name string, line_text string", rows), str(tmp_path)
    )
    file_sizes = {
        f"file:{tmp_path / name}": (tmp_path / name).stat().st_size for name in names
    }
    client_class = type(spark.sparkContext._gateway._gateway_client)
    original_send = client_class.send_command
    with patch.object(
        client_class, "send_command", autospec=True, side_effect=original_send
    ) as spy:
        scan = scan_files(spark, file_sizes)
    assert collect_sorted_rows(scan.files(), "file_name", "header") == sorted(rows)
    assert sum(str(tmp_path) in call.args[1] for call in spy.call_args_list) == 1
