"""Tests that splitting a file across tasks gives the same result as reading it in one task."""

import csv
import io
import random
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import functions as F

from landfall.schema.model import ReadOptions
from landfall.session import temporary_setting
from landfall.sources.csv_blocks import SplitCsvFiles
from landfall.sources.files import WHOLE_FILE_BYTES_SETTING, FileContents
from landfall.sources.readers import read_folder
from landfall.streaming.ingest import FolderIngest
from landfall.streaming.redelivery import compute_fingerprints
from tests.support import awkward
from tests.support.compare import assert_same_rows


@contextmanager
def every_file_is_large(spark, block_bytes):
    with ExitStack() as stack:
        stack.enter_context(temporary_setting(spark, WHOLE_FILE_BYTES_SETTING, "0"))
        stack.enter_context(
            temporary_setting(spark, "spark.sql.files.openCostInBytes", "0")
        )
        stack.enter_context(
            temporary_setting(
                spark, "spark.sql.files.maxPartitionBytes", str(block_bytes)
            )
        )
        yield


def make_multiline_csv():
    rng, buffer = random.Random(7), io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(["id", "two\nlines" + "\n." * 200])
    for row_id in range(60):
        size = 700 if row_id == 30 else rng.randrange(12)
        writer.writerow([row_id, "".join(rng.choices('a,"\n\r ', k=size))])
    return buffer.getvalue()


def make_malformed_files(suffix, tokens):
    """Generate files from random tokens, byte-order marks and mixed line endings."""
    rng = random.Random(suffix)
    tokens = [*tokens, "\n", "\n", "\r\n", "\r", awkward.BOM]
    prefixes = ("", awkward.BOM, "a,b,c\n", f"{awkward.BOM}a,b,c\r\n")
    return {
        f"{n}.{suffix}": rng.choice(prefixes)
        + "".join(rng.choices(tokens, k=rng.randrange(60)))
        for n in range(60)
    }


MALFORMED_FILES = {
    "csv": make_malformed_files(
        "csv", ['"', '""', ',"', '",', '"\n', '\n"', ",", "a", "b", '"c"']
    ),
    "json": make_malformed_files("json", ['{"a":1}\n', '{"b":"x"}', "{", " "]),
}


@pytest.mark.parametrize("block_bytes", [9, 40, 1000])
@pytest.mark.parametrize("file_format", MALFORMED_FILES)
def test_splitting_does_not_change_rows_or_fingerprints(
    spark, land, file_format, block_bytes
):
    folder = land(
        MALFORMED_FILES[file_format] | {f"bytes.{file_format}": b"a\n\xff\xfe\n"}
    )

    def read():
        df = read_folder(
            spark, folder, ReadOptions(file_format, lineage=("source_filename",))
        )
        fingerprints_df = compute_fingerprints(
            FileContents.of_folder(spark, folder, file_format)
        )
        return (
            df.columns,
            sorted(map(repr, df.collect())),
            dict(fingerprints_df.collect()),
        )

    expected = read()
    with every_file_is_large(spark, block_bytes):
        assert read() == expected
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize("later_field", ["plain", '"quoted, too"'])
def test_unterminated_quote_does_not_drop_records_in_large_file(
    spark, land, later_field
):
    records = [f"{n},{later_field},{'x' * 100}" for n in range(90_000)]
    records[10] = '10,"cut off'
    df = read_folder(
        spark, land({"a.csv": "\n".join(["n,a,b", *records])}), ReadOptions("csv")
    )
    unterminated_value = F.max(F.when(F.col("n") == "10", F.col("a")))
    assert_same_rows(df.agg(F.count("*"), unterminated_value), [(90_000, '"cut off')])


@pytest.mark.parametrize(
    ("file_format", "files"),
    [
        ("csv", {path: text for path, _, text in awkward.csv_files()}),
        (
            "csv",
            {
                "a.csv": make_multiline_csv(),
                "b.csv": "\n" * 700 + 'id,size\n1,5" disk\n2,3"\n',
            },
        ),
        ("json", {path: text for path, _, text in awkward.json_files()}),
    ],
    ids=["awkward csv", "records across blocks", "awkward json"],
)
def test_split_ingest_matches_whole_file_read(
    spark, lake, land, tmp_path, file_format, files
):
    folder = land(files)
    options = ReadOptions(file_format, lineage=("source_filename",))
    unsplit_df = read_folder(spark, folder, options)
    expected = unsplit_df.collect()
    with every_file_is_large(spark, block_bytes=256):
        ingest = FolderIngest(
            spark, folder, lake.bronze("t"), str(tmp_path / "state"), options
        )
        ingest.run()
    assert ingest.read().columns == [*unsplit_df.columns, "ingest_batch"]
    assert_same_rows(ingest.read().drop("ingest_batch"), expected)


def test_large_file_is_split_across_tasks(spark, land):
    folder = land({"big.csv": "n\n" + "".join(f'"{n}"\n' for n in range(2000))})
    with every_file_is_large(spark, block_bytes=2000):
        df = read_folder(spark, folder, ReadOptions("csv"))
        task_rows = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(task_rows) == 2000 and max(task_rows) < 400


def test_fingerprints_depend_on_content_and_order_but_not_block_size(spark, land):
    lines = [f"{n}\n" for n in range(300)]
    contents = {
        "a": lines,
        "b": lines,
        "c": lines[::-1],
        "d": [*lines[:-1], lines[-1].strip()],
    }
    folder = land(
        {f"{name}.json": "".join(content) for name, content in contents.items()}
    )

    def collect_fingerprints(block_bytes):
        with every_file_is_large(spark, block_bytes):
            fingerprints_df = compute_fingerprints(
                FileContents.of_folder(spark, folder, "json")
            )
            return [row.fingerprint for row in sorted(fingerprints_df.collect())]

    a, b, c, d = collect_fingerprints(300)
    assert a == b and len({a, c, d}) == 3
    assert collect_fingerprints(777) == [a, b, c, d]


def test_block_size_is_capped_regardless_of_partition_size(spark, land):
    folder = land({"big.csv": ("x" * 1023 + "\n") * 40 * 1024})
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        blocks_df = (
            FileContents.of_folder(spark, folder, "csv").lines.groupBy("block").count()
        )
        max_lines, total_lines = blocks_df.agg(F.max("count"), F.sum("count")).first()
    assert max_lines <= 16 * 1024 + 1 and total_lines == 40 * 1024


def test_file_path_is_not_sent_to_python_workers(spark, land, capsys):
    with every_file_is_large(spark, block_bytes=1000):
        files = FileContents.of_folder(
            spark, land({"a.csv": make_multiline_csv()}), "csv"
        )
        SplitCsvFiles(files.lines).records(lambda headers: headers).explain()
    (plan_node,) = [
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    ]
    assert "source_file" not in plan_node
