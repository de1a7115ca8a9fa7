"""HTML tables from stored web pages, parsed with Spark regular expressions.

A table is a ``<table ...>`` element closed by ``</table>``; tables inside
comments or ``<script>`` elements do not count, and an unclosed table (a page
cut off mid-way) is dropped. Tables are assumed flat (not nested). Tag names
match in any letter case. Cell text has tags removed, ``&nbsp;`` read as a
space and surrounding white space trimmed.

Everything is a per-row expression over the page, so parsing is map-side
and never shuffles: tables, rows and cells are arrays until exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMENT = r"(?s)<!--.*?-->"
OPEN_COMMENT = r"(?s)<!--.*$"
SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
OPEN_SCRIPT = r"(?is)<script\b.*$"
TABLE = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL = r"(?is)<t[dh]\b[^>]*>.*?</t[dh]\s*>"
CELL_TAG = r"(?is)^<(t[dh])"
CELL_BODY = r"(?is)^<t[dh]\b[^>]*>(.*)</t[dh]\s*>$"
TAG = r"<[^>]*>"


def visible_html(html: Column) -> Column:
    """The page without comments and script elements (closed or cut off)."""
    out = F.regexp_replace(html, COMMENT, "")
    out = F.regexp_replace(out, OPEN_COMMENT, "")
    out = F.regexp_replace(out, SCRIPT, "")
    return F.regexp_replace(out, OPEN_SCRIPT, "")


def cell_text(body: Column) -> Column:
    text = F.regexp_replace(F.regexp_replace(body, TAG, ""), "(?i)&nbsp;", " ")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def tables_of(html: Column) -> Column:
    """array<string>: the inner HTML of each counted table, in page order."""
    return F.regexp_extract_all(visible_html(html), F.lit(TABLE), 1)


def rows_of(table: Column) -> Column:
    """array<string>: the inner HTML of each <tr> of a table."""
    return F.regexp_extract_all(table, F.lit(ROW), 1)


def cells_of(row: Column) -> Column:
    """array<struct<is_header boolean, text string>> for the <td>/<th> cells of a row."""
    raw = F.regexp_extract_all(row, F.lit(CELL), 0)
    return F.transform(raw, lambda c: F.struct(
        (F.lower(F.regexp_extract(c, CELL_TAG, 1)) == "th").alias("is_header"),
        cell_text(F.regexp_extract(c, CELL_BODY, 1)).alias("text")))


def html_tables(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """Every cell: (page_id, table_no, row_no, col_no, is_header, text), positions from 1."""
    t = pages.select(F.col(page_id).alias("page_id"), F.posexplode(tables_of(F.col(html))).alias("_t", "_table"))
    r = t.select("page_id", "_t", F.posexplode(rows_of(F.col("_table"))).alias("_r", "_row"))
    c = r.select("page_id", "_t", "_r", F.posexplode(cells_of(F.col("_row"))).alias("_c", "_cell"))
    return c.select("page_id", (F.col("_t") + 1).cast("int").alias("table_no"),
                    (F.col("_r") + 1).cast("int").alias("row_no"), (F.col("_c") + 1).cast("int").alias("col_no"),
                    F.col("_cell.is_header").alias("is_header"), F.col("_cell.text").alias("text"))


def decimal_value(text: Column) -> Column:
    """A decimal number written with a point or a single decimal comma; NULL otherwise."""
    ok = text.rlike(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$")
    return F.when(ok, F.regexp_replace(text, ",", ".").try_cast("double"))


def whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def paired_rows(pages: DataFrame, keep=(), key_table: int = 1, value_table: int = 2,
                html: str = "html") -> DataFrame:
    """Rows of the key table paired by position with rows of the value table.

    Output: keep..., row_no, key_cells, value_cells (cell structs), for pages
    with both tables and positions present in both. Row-local: no join.
    """
    tables = tables_of(F.col(html))
    p = pages.select(*keep, tables.alias("_tables")).where(F.size("_tables") >= max(key_table, value_table))
    k_rows = rows_of(F.try_element_at("_tables", F.lit(key_table)))
    v_rows = rows_of(F.try_element_at("_tables", F.lit(value_table)))
    z = p.select(*keep, F.posexplode(F.arrays_zip(k_rows.alias("k"), v_rows.alias("v"))).alias("_pos", "_kv"))
    z = z.where(F.col("_kv.k").isNotNull() & F.col("_kv.v").isNotNull())
    return z.select(*keep, (F.col("_pos") + 1).cast("int").alias("row_no"),
                    cells_of(F.col("_kv.k")).alias("key_cells"), cells_of(F.col("_kv.v")).alias("value_cells"))


def series_from_tables(pages: DataFrame, keep=(), columns: int = 13, html: str = "html") -> DataFrame:
    """Numeric series: (keep..., key, col_no, value) pairing table 1 keys with table 2 values.

    The key is the whole number in the first cell of a table-1 row (header
    rows drop out); values are cells 1..columns of the matching table-2 row,
    NULL when missing or not a number.
    """
    rows = paired_rows(pages, keep, html=html)
    rows = rows.withColumn("key", whole_number(F.try_element_at("key_cells", F.lit(1))["text"])).where(F.col("key").isNotNull())
    ex = rows.select(*keep, "key", "value_cells", F.explode(F.sequence(F.lit(1), F.lit(columns))).alias("col_no"))
    cell = F.when(F.col("col_no") <= F.size("value_cells"), F.try_element_at("value_cells", F.col("col_no"))["text"])
    return ex.select(*keep, "key", F.col("col_no").cast("int").alias("col_no"), decimal_value(cell).alias("value"))
