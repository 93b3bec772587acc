"""Plain-SQL statements of the dump grammar, for checking the Spark jobs.

The constants named ``*_SQL`` beside each job state its result in portable SQL
(DuckDB dialect) over the input tables registered as views under their own
names (``dump_lines``, ``stg_product``, ...). They share no code with the Spark
implementation: the framing below uses plain global window functions, which
is fine for a check over small data and is exactly what the Spark jobs avoid.
"""

from __future__ import annotations

from shelfmark.functions.dump_syntax import WHITESPACE_CLASS


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def as_int(expr: str) -> str:
    """Integer value of a text, NULL unless it is an optionally signed run of digits."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def as_date(expr: str) -> str:
    """A real date written year-month-day (one- or two-digit month and day), else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)")


def colon_field(expr: str) -> str:
    return strip(f"split_part({expr}, ':', 2)")


# Every non-preamble dump line with its record number, Id line, integer id,
# kind and stripped text ("lines"), as CTEs to prefix a query with.
DUMP_LINES_CTE = f"""
WITH stripped AS (
  SELECT file_name, line_no, {strip('line')} AS t FROM dump_lines
), kinds AS (
  SELECT *, CASE
    WHEN starts_with(t, 'Id:') THEN 'id'
    WHEN starts_with(t, 'ASIN:') THEN 'asin'
    WHEN starts_with(t, 'title:') THEN 'title'
    WHEN starts_with(t, 'group:') THEN 'group'
    WHEN starts_with(t, 'salesrank:') THEN 'salesrank'
    WHEN starts_with(t, 'similar:') THEN 'similar'
    WHEN starts_with(t, 'categories:') THEN 'categories'
    WHEN starts_with(t, '|') THEN 'path'
    WHEN starts_with(t, 'reviews:') THEN 'reviews'
    WHEN contains(t, 'cutomer') AND contains(t, 'helpful') THEN 'review'
  END AS kind
  FROM stripped
), ordered AS (
  SELECT *,
    SUM(CASE WHEN kind = 'id' THEN 1 ELSE 0 END)
      OVER (ORDER BY file_name, line_no ROWS UNBOUNDED PRECEDING) AS record_no,
    MAX(CASE WHEN kind = 'id' THEN line_no END)
      OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS first_line_no
  FROM kinds
), framed AS (
  SELECT * FROM ordered WHERE first_line_no IS NOT NULL
), ids AS (
  SELECT record_no, {as_int(colon_field('t'))} AS id_product FROM framed WHERE kind = 'id'
), lines AS (
  SELECT f.*, i.id_product FROM framed f JOIN ids i USING (record_no)
)"""

# Per record: scalar attributes from the last line of each kind.
RECORD_ATTRIBUTES_CTE = DUMP_LINES_CTE + f""",
attrs AS (
  SELECT record_no, MIN(id_product) AS id_product,
    arg_max_null(NULLIF({colon_field('t')}, ''), line_no) FILTER (WHERE kind = 'asin') AS asin,
    arg_max_null(NULLIF({strip("substr(t, strpos(t, ':') + 1)")}, ''), line_no) FILTER (WHERE kind = 'title') AS title,
    arg_max_null(NULLIF({colon_field('t')}, ''), line_no) FILTER (WHERE kind = 'group') AS prod_group,
    arg_max_null({colon_field('t')}, line_no) FILTER (WHERE kind = 'salesrank') AS salesrank_text,
    arg_max_null(t, line_no) FILTER (WHERE kind = 'reviews') AS reviews_line,
    arg_max_null(t, line_no) FILTER (WHERE kind = 'similar') AS similar_line,
    arg_max_null({strip("split_part(t, ' ', 2)")}, line_no) FILTER (WHERE kind = 'categories') AS categories_text,
    COUNT(*) FILTER (WHERE kind = 'review') AS review_lines,
    COUNT(*) FILTER (WHERE kind = 'path') AS path_lines
  FROM lines GROUP BY record_no
), records AS (
  SELECT record_no, id_product, asin, title, prod_group,
    {as_int("NULLIF(salesrank_text, '')")} AS salesrank,
    {as_int(strip("string_split(reviews_line, ' ')[3]"))} AS total_review,
    {as_int(strip("string_split(reviews_line, ' ')[6]"))} AS declared_downloaded,
    TRY_CAST({strip("string_split(reviews_line, ' ')[10]")} AS DOUBLE) AS avg_rating,
    {as_int('categories_text')} AS declared_categories,
    reviews_line, similar_line, review_lines, path_lines
  FROM attrs
)"""

# Review lines with their typed fields (1-based list indexing).
REVIEW_LINES_PART = f""",
review_pieces AS (
  SELECT record_no, line_no, id_product, list_filter(string_split(t, ' '), lambda x: x <> '') AS p
  FROM lines WHERE kind = 'review'
), review_rows AS (
  SELECT record_no, line_no, id_product,
    p[1] AS date_text, {as_date('p[1]')} AS data_review, p[3] AS customer,
    {as_int('p[5]')} AS rating, {as_int('p[7]')} AS votes, {as_int('p[9]')} AS helpful
  FROM review_pieces
)"""
REVIEW_LINES_CTE = DUMP_LINES_CTE + REVIEW_LINES_PART
RECORDS_AND_REVIEWS_CTE = RECORD_ATTRIBUTES_CTE + REVIEW_LINES_PART

# Category path tokens decoded, non-integer ids dropped, with neighbours.
PATH_NODES_PART = f""",
path_tokens AS (
  SELECT record_no, id_product, line_no,
    list_filter(list_transform(string_split(t, '|'), lambda x: {strip('x')}), lambda x: x <> '') AS toks
  FROM lines WHERE kind = 'path'
), token_rows AS (
  SELECT record_no, id_product, line_no, i, toks[i] AS tok
  FROM (SELECT *, generate_subscripts(toks, 1) AS i FROM path_tokens)
), decoded AS (
  SELECT record_no, id_product, line_no, i,
    NULLIF({strip("split_part(tok, '[', 1)")}, '') AS category_name,
    {as_int(strip("regexp_replace(string_split(tok, '[')[-1], '\\]+$', '')"))} AS id_category
  FROM token_rows
), nodes AS (
  SELECT record_no, id_product, line_no, id_category, category_name,
    ROW_NUMBER() OVER (PARTITION BY record_no, line_no ORDER BY i) - 1 AS pos,
    COUNT(*) OVER (PARTITION BY record_no, line_no) AS n,
    LEAD(id_category) OVER (PARTITION BY record_no, line_no ORDER BY i) AS child_id,
    LAG(id_category) OVER (PARTITION BY record_no, line_no ORDER BY i) AS parent_id
  FROM decoded WHERE id_category IS NOT NULL
)"""
PATH_NODES_CTE = DUMP_LINES_CTE + PATH_NODES_PART

# Similar lists of each record's last similar line, element by element.
SIMILAR_ELEMENTS_CTE = RECORD_ATTRIBUTES_CTE + f""",
similar_lists AS (
  SELECT record_no, id_product,
    list_transform(string_split({colon_field('similar_line')}, '  '), lambda x: {strip('x')}) AS l
  FROM records WHERE similar_line IS NOT NULL
), similar_elements AS (
  SELECT record_no, id_product, l, generate_subscripts(l, 1) AS i FROM similar_lists
), pairs AS (
  SELECT record_no, CAST(i - 1 AS INTEGER) AS pos, id_product, l[i] AS asin_similar
  FROM similar_elements WHERE i >= 2
)"""

# A staged review date is valid when it is a real year-month-day date.
VALID_DATE = as_date("data_review")
