"""Independent DuckDB SQL implementations of the source queries, used to compute expected test results."""

from tarnworks.functions.expected_sql import inferred_type_sql, null_if_marker_sql
from tarnworks.plans.expected_sql import QUOTES


def _json_string_sql(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN json_extract_string({json_expr}, '{path}') END"


def _json_number_sql(json_expr: str, path: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string({json_expr}, '{path}')::DOUBLE END"""


def _length(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'ARRAY' THEN json_array_length(doc, '{path}')::INTEGER END"


_DOCUMENTS = """(
    SELECT doc_id, CASE WHEN json_valid(doc_text) THEN
        CASE WHEN json_type(doc_text) = 'OBJECT' THEN doc_text::JSON END END AS doc
    FROM item_documents)"""

FLAT_ITEMS = f"""
SELECT doc_id, doc IS NOT NULL AS is_valid, {_json_string_sql("doc", "$.item_code")} AS item_code,
    CASE WHEN json_type(doc, '$.revision') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.revision') AS BIGINT) END AS revision,
    {_json_string_sql("doc", "$.title")} AS title,
    {_json_string_sql("doc", "$.category.department")} AS category_department,
    {_json_string_sql("doc", "$.category.shelf")} AS category_shelf,
    {_json_number_sql("doc", "$.weight_g")} AS weight_g,
    {_length("$.tags")} AS tag_count, {_length("$.offers")} AS offer_count
FROM {_DOCUMENTS}
"""

ITEM_OFFERS = f"""
WITH numbered AS (SELECT *, unnest(range({_length("$.offers")})) AS place FROM {_DOCUMENTS}),
offers AS (SELECT *, json_extract(doc, '$.offers[' || place || ']') AS offer FROM numbered)
SELECT doc_id, (place + 1)::INTEGER AS offer_no, {_json_string_sql("doc", "$.item_code")} AS item_code,
    {_json_string_sql("offer", "$.supplier")} AS supplier, {_json_number_sql("offer", "$.price")} AS price
FROM offers
"""

DOCUMENT_FIELDS = f"""
WITH RECURSIVE nodes(doc_id, field_path, node) AS (
    SELECT doc_id, NULL::VARCHAR, doc FROM {_DOCUMENTS} WHERE doc IS NOT NULL
    UNION ALL
    SELECT doc_id,
        CASE json_type(node) WHEN 'ARRAY' THEN field_path || '[]' ELSE concat_ws('.', field_path, child.key) END,
        child.value
    FROM (FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')), json_each(node) child)
SELECT field_path,
    CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
    count(DISTINCT doc_id) AS doc_count, count(*) AS value_count
FROM nodes WHERE field_path IS NOT NULL GROUP BY 1, 2
"""

UPLOAD_RECORDS = r"""(
WITH records AS (
    SELECT *, CASE WHEN file_name LIKE '%.tsv' THEN chr(9) WHEN file_name LIKE '%.txt' THEN '|' ELSE ',' END AS mark
    FROM upload_lines WHERE regexp_matches(line_text, '\S')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1),
split AS (
    SELECT file_name, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || mark, '("(?:[^"]|"")*"|[^' || mark || ']*)[' || mark || ']', 1)
    ] AS fields FROM records)
SELECT file_name, fields[1] AS store_name, fields[2] AS sales_rep, fields[3] AS sale_date,
    fields[4] AS units_sold, fields[5] AS net_amount, fields[6] AS remark
FROM split)"""

UPLOAD_COLUMN_TYPES = f"""
WITH fields AS (
    SELECT file_name, column_name, {null_if_marker_sql("raw")} AS field
    FROM {UPLOAD_RECORDS} UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (store_name, sales_rep, sale_date, units_sold, net_amount, remark)))
SELECT file_name, column_name, {inferred_type_sql("field")} AS data_type,
    count(field) AS value_count, count(*) - count(field) AS null_count
FROM fields GROUP BY file_name, column_name
"""

EXPORTED_QUOTES = f"""
SELECT * EXCLUDE (trade_year, trade_month) REPLACE (nullif(ticker, '') AS ticker, nullif(trade_date, '') AS trade_date)
FROM {QUOTES}
"""
