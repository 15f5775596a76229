"""All CSV contents in these tests, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.errors import InputError
from tallyhouse.functions.parsing import MISSING_TOKENS
from tallyhouse.operators.csv_lines import infer_column_types, parse_csv_lines
from tallyhouse.sources.csv_files import read_csv, read_csv_lines, write_csv
from tests.support import collect_column, rows_of, settings, table


def random_strings(alphabet, count):
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


def unless_missing(text):
    return None if text in MISSING_TOKENS else text


def make_csv_lines_df(*files):
    file_lines = [
        (file_id, text) for file_id, lines in enumerate(files) for text in lines
    ]
    return table(
        schemas.CSV_LINES, [(n, *line) for n, line in enumerate(file_lines)][::-1]
    )


def override_max_partition_bytes(size):
    return settings({"spark.sql.files.maxPartitionBytes": size})


@pytest.fixture(params=[2**30, 30_000], ids=["whole", "split"])
def small_and_large_files(request):
    with override_max_partition_bytes(request.param):
        yield


@pytest.mark.parametrize("note", ['"a,""b"""', '"a\nb"'])
def test_file_with_quoted_fields_is_split_across_partitions(spark, tmp_path, note):
    (tmp_path / "orders.csv").write_text(
        "order_id,note\n" + "1,\n" * 1000 + f"2,{note}\n"
    )
    with override_max_partition_bytes(1000):
        orders = read_csv(spark, str(tmp_path), schemas.ORDERS)
    partition_ids = collect_column(orders, spark_partition_id())
    assert (
        len(partition_ids) == 1001
        and max(map(partition_ids.count, set(partition_ids))) < 400
    )


@pytest.mark.parametrize(
    ("endings", "split_bytes"),
    [
        (["\n"], 97),
        (["\r\n"], 150),
        (["\n", "\r\n"], 61),
        (["\n", "\r\n", "\n\r\n"], 2**20),
    ],
)
def test_preserves_records_across_line_endings_and_splits(
    spark, tmp_path, endings, split_bytes
):
    rng = random.Random(split_bytes)
    texts = random_strings(['"', ",", "\n", "\r\n", "a", ',"', '"\n'], 297)
    texts += ['1,"a",b\n' * 60, "x" * 400 + "\n" + "y" * 400, "a,b,c"]
    rows = [*zip(texts[::3], texts[1::3], texts[2::3]), ("a", "b\nb", "c")]
    records = (
        ",".join(
            text if text.isalpha() else '"' + text.replace('"', '""') + '"'
            for text in row
        )
        for row in [("a", "b\nb", "c"), *rows]
    )
    content = "".join(record + rng.choice(endings) for record in records)
    (tmp_path / "file.csv").write_bytes(content.encode())
    with override_max_partition_bytes(split_bytes):
        df = read_csv(spark, str(tmp_path), StructType(), position="at")
    assert df.columns == ["a", "b\nb", "c", "at"]
    sorted_rows = sorted(rows_of(df), key=lambda row: (row[3]["split"], row[3]["line"]))
    assert [row[:3] for row in sorted_rows] == [
        tuple(map(unless_missing, row)) for row in rows
    ]


@pytest.mark.parametrize("later_row", ["3,plain", '3,"quoted, and so"'])
def test_unclosed_quote_error_includes_file_name(spark, tmp_path, later_row):
    (tmp_path / "good.csv").write_text('order_id,note\n1,"a\nb"\n')
    (tmp_path / "bad.csv").write_text(
        'order_id,note\n1,"open\n' + "2,x\n" * 99 + later_row
    )
    with override_max_partition_bytes(150), pytest.raises(
        InputError, match="bad.csv has a quote"
    ):
        read_csv(spark, str(tmp_path), schemas.ORDERS)


def test_stray_quote_does_not_affect_other_rows(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        'order_id,status\n1,27" screen\n2,"a"b\n3, "c\n4\n'
    )
    orders = read_csv(spark, str(tmp_path), schemas.ORDERS)
    assert rows_of(orders) == [(1, '27" screen'), (2, "ab"), (3, ' "c'), (4, None)]


def test_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(b"order_id,status\r1,Completed\r")
    with pytest.raises(InputError, match="LF or CRLF"):
        read_csv(spark, str(tmp_path), schemas.ORDERS)


def test_infers_narrowest_type_for_undeclared_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "cost,age,weight,code,empty,AGE,\n1, 41,1, 7,,1,1\n"
    )
    (tmp_path / "b.csv").write_text("cost,age,weight,code,empty,AGE,\n2,NA,2.5,7b,NA\n")
    products = read_csv(spark, str(tmp_path), schemas.PRODUCTS)
    assert products.schema == StructType.fromDDL(
        "cost double, age bigint, weight double, code string, empty string, AGE_c5 long, _c6 long"
    )
    assert sorted(rows_of(products, "cost", "age", "weight", "code")) == [
        (1.0, 41, 1.0, " 7"),
        (2.0, None, 2.5, "7b"),
    ]


@pytest.mark.usefixtures("small_and_large_files")
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "📦",
        "NA",
        "\ufeff",
        "\0",
    ]
    texts = [*random_strings(alphabet, 3000), None, 'x"' * 200_000]
    rows = [
        (first, n, last) for n, (first, last) in enumerate(zip(texts, reversed(texts)))
    ]
    source_df = table("first string, n bigint, last string", rows)
    write_csv(source_df, str(tmp_path))
    expected = [
        (unless_missing(first), n, unless_missing(last)) for first, n, last in rows
    ]
    assert (
        rows_of(read_csv(spark, str(tmp_path), source_df.schema).orderBy("n"))
        == expected
    )


def test_round_trip_overwrites_files_and_preserves_numbers_and_timestamps(
    spark, tmp_path
):
    write_csv(spark.range(50), str(tmp_path))
    rows = [
        (-(2**63), 1e-7, datetime(2025, 3, 9, 2, 30)),
        (0, None, None),
        (2**63 - 1, 0.1 + 0.2, datetime(2025, 1, 1, 0, 0, 0, 120_000)),
    ]
    source_df = table("id bigint, amount double, at timestamp_ntz", rows)
    write_csv(source_df, str(tmp_path))
    assert (
        rows_of(read_csv(spark, str(tmp_path), source_df.schema).orderBy("id")) == rows
    )


def test_resolves_columns_by_name_and_reads_unknown_columns_as_strings(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_bytes(
        b'\xef\xbb\xbfcost,shelf.no,product_id\r\nN/A,007,3.0\r\n1d,"a\r\nb",4\r\n'
    )
    products = read_csv(spark, str(path), schemas.PRODUCTS)
    assert products.columns == ["cost", "shelf.no", "product_id"]
    assert rows_of(products, "cost", "product_id") == [(None, 3), (None, 4)]
    assert rows_of(products)[0][1] == "007"


def test_reports_missing_files_and_required_columns(spark, tmp_path):
    path = tmp_path / "products.csv"
    with pytest.raises(InputError, match="not found"):
        read_csv(spark, str(path), schemas.PRODUCTS)
    path.write_text("product_id\n1\n")
    with pytest.raises(InputError, match="category, cost"):
        read_csv(
            spark,
            str(path),
            schemas.PRODUCTS,
            required=["product_id", "category", "cost"],
        )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("product_id,cost\n1,2\n")
    (tmp_path / "b.csv").write_text("cost,product_id\n3,4\n")
    with pytest.raises(InputError, match="b.csv differs"):
        read_csv(spark, str(tmp_path), schemas.PRODUCTS)


def test_position_preserves_row_order_across_files_and_splits(spark, tmp_path):
    for name, order_ids in {"a.csv": range(300), "b.csv": range(300, 3000)}.items():
        (tmp_path / name).write_text("\n".join(map(str, ["order_id", *order_ids])))
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        orders = read_csv(spark, str(tmp_path), schemas.ORDERS, position="at")
        assert collect_column(orders.orderBy("at"), "order_id") == list(range(3000))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_lines_written_by_csv_module(quoting):
    texts = [
        *random_strings(['"', ",", " ", "\\", "a", "é", "NA"], 897),
        *['",' * 50_000] * 3,
    ]
    rows = list(zip(texts[::3], texts[1::3], texts[2::3]))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "b", "c"), *rows])
    schema = StructType.fromDDL("a string, b string, c string")
    parsed = parse_csv_lines(
        make_csv_lines_df(buffer.getvalue().splitlines()), schema
    ).orderBy("line_no")
    assert rows_of(parsed, "a", "b", "c") == [
        tuple(map(unless_missing, row)) for row in rows
    ]


def test_malformed_line_does_not_affect_other_lines():
    bad_lines = ['1,"cut off', '1,a"b', '1,"a"b', '1, "a"', "1,a,too many"]
    lines = make_csv_lines_df(
        ["order_id,status", *bad_lines, "", "2"], ['order_id,"status', "3,a"]
    )
    parsed = parse_csv_lines(lines, schemas.ORDERS).orderBy("line_no")
    malformed_row = (None, None, True)
    assert rows_of(parsed, "order_id", "status", "malformed") == [
        *[malformed_row] * len(bad_lines),
        (2, None, False),
        malformed_row,
    ]


def test_lines_read_from_disk_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_id,status\n" + "1,Completed\n" * 500)
    (tmp_path / "b.csv").write_bytes(
        b"\xef\xbb\xbfstatus,till,order_id\r\nReturned,T2,2.0\r\n"
    )
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        parsed = parse_csv_lines(read_csv_lines(spark, str(tmp_path)), schemas.ORDERS)
        counts = rows_of(
            parsed.groupBy("order_id", "status").count().orderBy("order_id")
        )
    assert counts == [(1, "Completed", 500), (2, "Returned", 1)]


def test_infers_narrowest_type_that_fits_all_column_values():
    lines = [
        "whole,fraction,huge,text,day,empty",
        " +1,1,9223372036854775808,1,2025-01-01,NA",
        '"2",2.0,1,1d',
        "x,x,x,x,x,x,too many",
    ]
    columns = infer_column_types(make_csv_lines_df(lines, ["only_header"])).orderBy(
        "file_id", "column_no"
    )
    assert rows_of(columns, "column_name", "data_rows", "missing", "inferred_type") == [
        ("whole", 2, 0, "bigint"),
        ("fraction", 2, 0, "double"),
        ("huge", 2, 0, "double"),
        ("text", 2, 0, "string"),
        ("day", 2, 1, "string"),
        ("empty", 2, 2, "string"),
        ("only_header", 0, 0, "string"),
    ]
