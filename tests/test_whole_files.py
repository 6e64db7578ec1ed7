"""Tests for reading directories of many small files. All file names and contents are synthetic."""

import gzip

import pytest

from ratewake.jobs import loading
from ratewake.sources import files, folders, whole_files

PARTITION_KEYS = ("pair", "year")
CSV = b"timestamp,open,high,low,close\n2024-01-05 13:00:00,1,2,1,2\n"


def write(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def collect_binary_rows(df):
    return sorted(df.withColumn("value", df["value"].cast("binary")).collect())


def test_small_files_are_distributed_across_tasks_by_size(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    paths = [f"pair=P{n % 3}/year=2024/{n}.csv" for n in range(100 * cores)]
    root = write(tmp_path, dict.fromkeys(paths, CSV))
    files_df = files.read_price_files(spark, root)
    assert files_df.rdd.getNumPartitions() == cores and not files_df.inputFiles()
    assert [row.content for row in files_df.collect()] == [CSV.decode()] * len(paths)
    monkeypatch.setattr(
        whole_files, "TASK_BYTES", 50 * (len(CSV) + whole_files.OPEN_COST_BYTES)
    )
    assert files.read_price_files(spark, root).rdd.getNumPartitions() == 2 * cores


def test_files_in_already_loaded_partitions_are_not_opened(spark, lake, tmp_path):
    paths = [f"pair={pair}/year=2024/bars.csv" for pair in ("EURUSD", "GBPUSD")]
    files_df = files.read_price_files(
        spark, write(tmp_path / "raw", dict.fromkeys(paths, CSV))
    )
    loading.load_prices(lake, files_df.filter("pair = 'EURUSD'"))
    (tmp_path / "raw" / paths[0]).unlink()
    loading.load_prices(lake, files_df)
    assert sorted(row.pair for row in lake.prices.read().collect()) == [
        "EURUSD",
        "GBPUSD",
    ]


@pytest.mark.parametrize("max_named", [0, folders.MAX_NAMED_FOLDERS])
def test_exclude_partitions_drops_only_exact_matches(spark, monkeypatch, max_named):
    monkeypatch.setattr(folders, "MAX_NAMED_FOLDERS", max_named)
    excluded = [("", "1"), ("A/year=1", "2")]
    expected = [(None, "1"), ("A", "1/year=2"), ("", "01")]
    df, excluded_df = (
        spark.createDataFrame(keys, PARTITION_KEYS)
        for keys in (excluded + expected, excluded)
    )
    assert set(folders.exclude_partitions(df, excluded_df).collect()) == set(expected)


@pytest.mark.parametrize(
    ("pattern", "n_files"), [("*", 7), ("[!b]*.csv", 5), ("{a,b}.*", 5)]
)
def test_read_whole_files_matches_spark_reader_on_edge_cases(
    spark, tmp_path, pattern, n_files
):
    contents = {
        "pair=EURUSD/year=2024/a.csv": CSV,
        "pair=EURUSD/year=2024/b.csv": b"\xef\xbb\xbfnot UTF-8: \xff\r\n",
        "pair=EURUSD/year=2024/c d+(1)#%41.csv": CSV,
        "pair=EURUSD/year=2024/notes.txt": b" ",
        "pair=EURUSD/year=2024/empty.csv": b"",
        "pair=EURUSD/year=2024/.hidden.csv": CSV,
        "pair=EURUSD/year=2024/_hidden.csv": CSV,
        "pair=EURUSD/year=2024/a.csv._COPYING_": CSV,
        "pair=EURUSD/year=2024/_temporary/a.csv": CSV,
        "pair=EUR%2FUSD%3DX/year=007/a.csv": CSV,
        "pair=eur usd+/year=2024/a.csv": CSV,
        "pair=__HIVE_DEFAULT_PARTITION__/year=2024/a.csv": CSV,
    }
    root = write(tmp_path / "raw files", contents)
    actual = collect_binary_rows(
        whole_files.read_whole_files(spark, root, PARTITION_KEYS, pattern)
    )
    assert actual == collect_binary_rows(
        whole_files.read_with_spark(spark, root, PARTITION_KEYS, pattern)
    )
    assert len(actual) == n_files


def test_gzip_files_are_decompressed(spark, tmp_path):
    root = write(tmp_path, {"pair=EURUSD/year=2024/a.csv.gz": gzip.compress(CSV)})
    assert (
        whole_files.read_whole_files(spark, root, PARTITION_KEYS, "*").first().value
        == CSV.decode()
    )
