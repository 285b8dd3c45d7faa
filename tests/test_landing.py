import random
import sys

import pytest
from pyspark.sql.functions import lit

from tallyhouse.feed import HEADER
from tallyhouse.operators.lookup import Lookup
from tallyhouse.plans.export import export_daily_files
from tallyhouse.sources.folder import Folder
from tallyhouse.sources.landing import list_files, scan_files
from tallyhouse.sources.text_files import write_text_files
from tests.support import (
    make_fact_row,
    make_facts_df,
    make_df,
    write_landing_files,
    collect_sorted_rows,
)


def scan_folder(spark, folder, **options):
    files_df = list_files(spark, folder)
    scan = scan_files(
        spark, dict(files_df.select("file_path", "file_size").collect()), **options
    )
    return scan, scan.data_lines(Lookup(scan.numbering(lit(True))))


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_line_numbers_are_sequential_across_splits(
    spark, tmp_path, configure, generated_code
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.codegen.wholeStage": generated_code,
        }
    )
    rng = random.Random(1)
    lines_by_file = {
        name: [
            rng.choice(["", " \r", f" é{n}\r", str(n) * (n % 9)]) for n in range(600)
        ]
        for name in ("a.csv", "b.csv")
    }
    lines_by_file["a.csv"][100:100] = ["x" * 3000, *[""] * 2000]
    folder = write_landing_files(
        tmp_path,
        {name: "\n".join(["head", *lines]) for name, lines in lines_by_file.items()},
    )

    scan, lines_df = scan_folder(spark, folder)
    assert scan.splits.count() > 8
    assert collect_sorted_rows(lines_df) == [
        (name, line_no, text)
        for name, raw_lines in lines_by_file.items()
        for line_no, text in enumerate(filter(None, map(str.strip, raw_lines)), 1)
    ]


def test_headers_preserve_bom_and_blank_first_line(spark, tmp_path):
    # Synthetic data: invalid UTF-8, and BOM-prefixed files with and without a trailing newline.
    files = {
        "mark": b"\xef\xbb\xbfh\nx\n",
        "mark, open end": b"\xef\xbb\xbfh\r\nx",
        "open end": b"h\nx",
        "blank first": b"\nh\nx\n",
        "latin": b"h\ncaf\xe9\n",
    }
    scan, _ = scan_folder(spark, write_landing_files(tmp_path, files))
    assert collect_sorted_rows(scan.files().filter("is_whole").drop("is_whole")) == [
        ("blank first", "", 2, True),
        ("latin", "h", 1, False),
        ("mark", "\ufeffh", 1, True),
        ("mark, open end", "\ufeffh", 1, True),
        ("open end", "h", 1, True),
    ]


def test_large_file_without_line_feeds_splits_on_carriage_returns(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    lines = [f"é{i}" for i in range(3000)]
    files = {"cr": "\r".join(["h", *lines]), "lf": "\n".join(["h", *lines])}
    scan, lines_df = scan_folder(
        spark, write_landing_files(tmp_path, files), long_line_bytes=500
    )
    assert collect_sorted_rows(scan.files()) == [
        (name, "h", 3000, True, True) for name in files
    ]
    assert scan.splits.filter("file_name = 'cr'").count() > 8
    assert collect_sorted_rows(lines_df) == [
        (name, *line) for name in files for line in enumerate(lines, 1)
    ]


@pytest.fixture
def store(request, monkeypatch):
    """Use mounted storage, or simulate a remote file system with or without concat support."""

    def resolve_as_remote(folder: Folder) -> Folder:
        folder.is_mounted = False
        return folder

    original_init = Folder.__init__

    def init_without_checksums(folder: Folder, *args) -> None:
        original_init(folder, *args)
        folder._files = folder._files.getRaw()

    if request.param != "mounted":
        monkeypatch.setattr(Folder, "resolved", resolve_as_remote)
    if request.param == "joining":
        monkeypatch.setattr(Folder, "__init__", init_without_checksums)


@pytest.mark.parametrize(
    ("store", "stretch_bytes"),
    [
        ("mounted", 16),
        ("mounted", 1000),
        ("mounted", sys.maxsize),
        ("joining", 0),
        ("plain", 0),
    ],
    indirect=["store"],
)
def test_parallel_write_preserves_line_order(
    spark, tmp_path, configure, store, stretch_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = {
        "long": [f"é{i}" for i in range(5000)],
        "wide": ["x" * 3000, None, ""],
        "exactly one stretch": ["0123456789"],
        "no lines.gz": [None],
    }
    rows = [
        (name, n, text) for name, lines in files.items() for n, text in enumerate(lines)
    ]
    lines_df = make_df(spark, "file_name string, n int, line_text string", rows[::-1])
    write_text_files(
        lines_df,
        str(tmp_path),
        order_by="n",
        header="head",
        stretch_bytes=stretch_bytes,
    )
    assert {
        path.name: path.read_bytes().decode() for path in tmp_path.glob("[!.]*")
    } == {
        name: "".join(f"{text}\n" for text in ["head", *lines] if text is not None)
        for name, lines in files.items()
    }


def test_write_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(
        spark, "file_name string, line_text string", [("../escaped", "x")]
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_text_files(lines_df, str(tmp_path / "inner"))
    assert not (tmp_path / "escaped").exists()


def test_reexport_overwrites_only_previously_exported_files(spark, tmp_path):
    folder = tmp_path / "out put%20"
    write_landing_files(folder, {"keep.txt": "mine", "sales_day_9.csv": "also mine"})
    export_daily_files(
        make_facts_df(spark, [make_fact_row("old"), make_fact_row("a", "2026-01-05")]),
        str(folder),
    )
    fact_rows = [
        make_fact_row("a", name='12" PAN', store=""),
        make_fact_row("b", "2025-12-30T23:59:59.9", price="0.5"),
    ]
    export_daily_files(make_facts_df(spark, fact_rows), str(folder))
    assert {path.name: path.read_text() for path in folder.glob("*.*")} == {
        "keep.txt": "mine",
        "sales_day_9.csv": "also mine",
        "sales_day_5.csv": f"{HEADER}\n",
        "sales_day_1.csv": f'{HEADER}\na,2026-01-01T12:00:00,,A,"12"" PAN",1,1.00\n',
        "sales_day_-1.csv": f"{HEADER}\nb,2025-12-30T23:59:59,north,A,MUG,1,0.50\n",
    }


@pytest.mark.parametrize("store", ["mounted", "plain"], indirect=True)
def test_listing_includes_empty_and_hidden_files_but_not_directories(
    spark, tmp_path, store
):
    write_landing_files(tmp_path / "folder", {"nested": "x"})
    folder = Folder(
        spark, write_landing_files(tmp_path, {"empty": "", "_é; b=1%20": "abc"})
    ).resolved()
    assert dict(folder.file_sizes()) == {"empty": 0, "_é; b=1%20": 3}
