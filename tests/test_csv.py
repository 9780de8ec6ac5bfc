import math
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from featurekit.sources.csv import read_csv, read_typed_csv, write_csv, write_sorted_csv
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


def test_strings_and_numbers_round_trip_exactly(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('", \\#\té', repeat=length)
    ]
    rows = [
        (text, i / 7, 2**40 + i, text) for i, text in enumerate([*texts, "NaN", None])
    ]
    df = create_literal_df(
        spark, rows, "first string, amount double, id bigint, last string"
    )
    write_csv(df, f"{tmp_path}/out")
    assert (
        sorted(read_csv(spark, f"{tmp_path}/out", dict(df.dtypes)).collect(), key=_id)
        == rows
    )


def test_read_csv_uses_header_order_and_infers_undeclared_types(spark, tmp_path):
    (tmp_path / "in.csv").write_text("EXTRA,CODE,NOTE\n1.5,007,a\n,8,\n")
    df = read_csv(spark, f"{tmp_path}/in.csv", {"code": "string", "absent": "int"})
    assert df.dtypes == [("extra", "double"), ("code", "string"), ("note", "string")]
    assert_rows_equal(df, [(1.5, "007", "a"), (None, "8", None)])


@pytest.mark.parametrize("declared", [{}, {"amount": "double"}])
def test_read_csv_parses_both_nan_spellings(spark, tmp_path, declared):
    (tmp_path / "in.csv").write_text("AMOUNT\nNaN\nnan\n1.5\n")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/in.csv", declared), [[math.nan], [math.nan], [1.5]]
    )


@pytest.mark.parametrize("content", ["A,B\n1,two\n", "B,A\n1,2\n"])
def test_read_typed_csv_fails_on_malformed_value_or_header_mismatch(
    spark, tmp_path, content
):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_typed_csv(spark, f"{tmp_path}/in.csv", {"a": "int", "b": "int"}).collect()


def test_write_csv_does_not_overwrite_by_default(spark, tmp_path):
    write_csv(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(2), f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("first", "second", "settled"),
    [
        ("12\nX", "12", "string"),
        ("1", "1.5", "double"),
        ("1", "5000000000", "bigint"),
        ("7", "", "int"),
    ],
)
def test_infers_common_type_across_sibling_files(
    spark, tmp_path, first, second, settled
):
    paths = [tmp_path / "first.csv", tmp_path / "second.csv"]
    for path, values in zip(paths, (first, second)):
        path.write_text(
            "ID,CODE\n" + "".join(f"1,{value}\n" for value in values.split("\n"))
        )
    for path, sibling in (paths, paths[::-1]):
        assert read_csv(spark, str(path), siblings=[str(sibling)]).dtypes[1] == (
            "code",
            settled,
        )


def test_sorted_csv_has_header_when_input_is_empty(spark, tmp_path):
    write_sorted_csv(spark.range(0).toDF("ID"), f"{tmp_path}/out", "ID")
    assert [path.read_text() for path in tmp_path.glob("out/*.csv")] == ["ID\n"]


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(("in_parts", "files"), [(False, 1), (True, 8)])
def test_sorted_csv_is_single_file_unless_parts_are_requested(
    spark, tmp_path, in_parts, files
):
    unsorted_df = spark.range(100, numPartitions=5).select(
        (F.col("id") * 37 % 100).alias("ID")
    )
    write_sorted_csv(spark.range(3).toDF("ID"), f"{tmp_path}/out", "ID")
    write_sorted_csv(unsorted_df, f"{tmp_path}/out", "ID", in_parts)
    assert read_typed_csv(spark, f"{tmp_path}/out", {"id": "int"}).count() == 100
    parts = [path.read_text().split() for path in sorted(tmp_path.glob("out/*.csv"))]
    assert [part[0] for part in parts] == ["ID"] * files
    assert [int(line) for part in parts for line in part[1:]] == list(range(100))


def _id(row):
    return row.id
