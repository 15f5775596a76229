"""Reading, parsing and cleaning raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tallyhouse import schemas
from tallyhouse.operators import cleaning, csv_lines
from tallyhouse.operators.products import with_product_attributes
from tallyhouse.operators.ranking import keep_first
from tallyhouse.plans import sql_parts as sql
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.tables import read_table, read_tables


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, deduplicate and validate the exported orders, and recompute their revenue."""
    return cleaning.clean_orders(read_table(spark, folder, "order_export"))


CLEAN_ORDERS_SQL = f"SELECT * FROM {sql.CLEAN_ORDERS}"


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export's dates and numbers; invalid values become null, or 0 for discounts."""
    return cleaning.coerce_orders(read_table(spark, folder, "order_export")).select(
        "line_no", "order_id", "order_date", "quantity", "unit_price", "discount_pct"
    )


COERCE_TYPES_SQL = f"""
    SELECT line_no, order_id, order_date, quantity, unit_price, discount_pct
    FROM {sql.PARSED_EXPORT}"""


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw export by order id, keeping the first row even if it is invalid."""
    return keep_first(read_table(spark, folder, "order_export"), "order_id", "line_no")


DEDUP_KEEP_FIRST_SQL = """
    SELECT * FROM order_export
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1"""


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each raw order row with its product name, category and list price."""
    export, products = read_tables(spark, folder, "order_export", "products")
    id_cols = ("line_no", "order_id", "product_id")
    return with_product_attributes(
        export.select(*id_cols), products, spread_by="line_no"
    ).select(*id_cols, "product_name", "category", "list_price", "known_product")


PRODUCT_LOOKUP_SQL = """
    SELECT line_no, order_id, e.product_id, product_name, category, p.selling_price AS list_price,
        p.product_id IS NOT NULL AS known_product
    FROM order_export e LEFT JOIN products p ON e.product_id = p.product_id"""


def customers_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write customers to CSV, read them back and parse their signup dates."""
    path = new_scratch_path(spark, "customers-csv")
    write_csv(read_table(spark, folder, "customers"), path)
    return cleaning.coerce_customers(read_csv(spark, path, schemas.RAW_CUSTOMERS))


CUSTOMERS_CSV_ROUNDTRIP_SQL = f"""
    SELECT customer_id, {sql.null_if_missing("customer_name")} AS customer_name,
        {sql.null_if_missing("region")} AS region, {sql.null_if_missing("segment")} AS segment,
        {sql.parse_timestamp("signup_date")} AS signup_date
    FROM customers"""

_SPLIT_CSV_LINES_SQL = """
    WITH split AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"')
                    ELSE left(field, -1) END
                FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
            ] END AS fields
        FROM order_csv_lines),
    headers AS (SELECT file_id, fields AS names FROM split WHERE is_header),
    data_lines AS (
        SELECT *, NOT coalesce(len(fields) <= len(names), false) AS malformed
        FROM split JOIN headers USING (file_id) WHERE NOT is_header AND line_text <> '')"""


def csv_order_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse reseller CSVs with varying headers into the orders schema, flagging malformed lines."""
    return csv_lines.parse_csv_lines(
        read_table(spark, folder, "order_csv_lines"), schemas.ORDERS
    )


def _field_sql(field: StructField) -> str:
    text = f"(CASE WHEN NOT malformed THEN fields[list_position(names, '{field.name}')] END)"
    as_decimal = f"try_cast(trim({text}) AS DECIMAL(38, 18))"
    sql_by_type = {
        "bigint": f"""CASE WHEN {sql.parse_number(text)} IS NOT NULL AND {as_decimal} % 1 = 0
            THEN try_cast({as_decimal} AS BIGINT) END""",
        "double": sql.parse_number(text),
        "timestamp_ntz": sql.parse_timestamp(text),
        "string": sql.null_if_missing(text),
    }
    return f"{sql_by_type[field.dataType.simpleString()]} AS {field.name}"


CSV_ORDER_SCAN_SQL = f"""{_SPLIT_CSV_LINES_SQL}
    SELECT line_no, file_id, {", ".join(map(_field_sql, schemas.ORDERS))}, malformed
    FROM data_lines"""


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each reseller file to reveal schema drift."""
    return csv_lines.infer_column_types(read_table(spark, folder, "order_csv_lines"))


CSV_TYPE_INFERENCE_SQL = f"""{_SPLIT_CSV_LINES_SQL},
    file_columns AS (
        SELECT file_id, generate_subscripts(names, 1)::INT AS column_no,
            unnest(names) AS column_name
        FROM headers),
    cells AS (
        SELECT c.*, line_no, {sql.null_if_missing("fields[column_no]")} AS cell
        FROM file_columns c LEFT JOIN data_lines d ON c.file_id = d.file_id AND NOT malformed)
    SELECT file_id, column_no, column_name, count(line_no) AS data_rows,
        count(line_no) - count(cell) AS missing,
        CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count(try_cast(cell AS BIGINT))
                FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'bigint'
            WHEN count(cell) = count({sql.parse_number("cell")}) THEN 'double'
            ELSE 'string' END AS inferred_type
    FROM cells GROUP BY ALL"""
