"""Reference SQL (DuckDB dialect) for the strict and lenient text readers.

These are common table expressions over the tables ``link_lines``,
``adjacency_lines`` and ``cell_lines``. The query modules prepend them to their own
reference statements, which tests run in DuckDB and compare with the Spark result.
"""

# Integer fields: optional sign, ASCII digits, in signed 64-bit range.
INT_FIELD = "'[+-]?[0-9]+'"
# Blank lines: white space only.
BLANK_LINE = "'[\\t\\n\\x0B\\f\\r ]*'"
# Decimal fields after trimming characters up to U+0020.
DECIMAL_FIELD = "'[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)'"

# edge_rows(path, line_no, src, dst): good lines of edge-list files without a bad line.
ACCEPTED_EDGE_LINES_SQL = f"""
edge_fields AS (
  SELECT path, line_no, string_split(line, ',') AS f
  FROM link_lines WHERE NOT regexp_full_match(line, {BLANK_LINE})
),
edge_parsed AS (
  SELECT path, line_no,
    CASE WHEN regexp_full_match(f[1], {INT_FIELD}) THEN TRY_CAST(f[1] AS BIGINT) END AS src,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], {INT_FIELD}) THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM edge_fields
),
edge_rejected AS (SELECT DISTINCT path FROM edge_parsed WHERE src IS NULL OR dst IS NULL),
edge_rows AS (
  SELECT * FROM edge_parsed WHERE path NOT IN (SELECT path FROM edge_rejected)
)"""

# lenient_edges(src, dst): every non-blank edge line, bad fields null.
LENIENT_EDGE_LINES_SQL = f"""
lenient_fields AS (
  SELECT string_split(line, ',') AS f
  FROM link_lines WHERE NOT regexp_full_match(line, {BLANK_LINE})
),
lenient_edges AS (
  SELECT
    CASE WHEN regexp_full_match(f[1], {INT_FIELD}) THEN TRY_CAST(f[1] AS BIGINT) END AS src,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], {INT_FIELD}) THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM lenient_fields
)"""

# adj_rows(id, nbrs), declared(id), arcs(src, dst), vertices(id) of accepted adjacency files.
ACCEPTED_ADJACENCY_SQL = f"""
adj_fields AS (
  SELECT path, line_no, regexp_replace(line, ',+$', '') AS body
  FROM adjacency_lines WHERE NOT regexp_full_match(line, {BLANK_LINE})
),
adj_checked AS (
  SELECT path, line_no, f,
    len(f) > 0 AND list_bool_and(list_transform(f,
      lambda x: regexp_full_match(x, {INT_FIELD}) AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS good
  FROM (SELECT path, line_no, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ',') END AS f
        FROM adj_fields)
),
adj_rejected AS (SELECT DISTINCT path FROM adj_checked WHERE NOT good),
adj_rows AS (
  SELECT CAST(f[1] AS BIGINT) AS id, list_transform(f[2:], lambda x: CAST(x AS BIGINT)) AS nbrs
  FROM adj_checked WHERE good AND path NOT IN (SELECT path FROM adj_rejected)
),
declared AS (SELECT DISTINCT id FROM adj_rows),
arcs AS (SELECT DISTINCT id AS src, unnest(nbrs) AS dst FROM adj_rows),
vertices AS (SELECT id FROM declared UNION SELECT dst FROM arcs)"""

# cell_rows(matrix, path, line_no, i, j, v) of accepted coordinate files.
ACCEPTED_CELLS_SQL = f"""
cell_fields AS (
  SELECT path, line_no, string_split(line, ',') AS f
  FROM cell_lines WHERE NOT regexp_full_match(line, {BLANK_LINE})
),
cell_parsed AS (
  SELECT path, line_no,
    CASE WHEN regexp_full_match(f[1], {INT_FIELD}) THEN TRY_CAST(f[1] AS BIGINT) END AS i,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], {INT_FIELD}) THEN TRY_CAST(f[2] AS BIGINT) END AS j,
    CASE WHEN len(f) >= 3
          AND regexp_full_match(regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), {DECIMAL_FIELD})
         THEN TRY_CAST(regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END AS v
  FROM cell_fields
),
cell_rejected AS (SELECT DISTINCT path FROM cell_parsed WHERE i IS NULL OR j IS NULL OR v IS NULL),
cell_rows AS (
  SELECT regexp_extract(path, '(?:^|/)matrix/([^/]+)/', 1) AS matrix, path, line_no, i, j, v
  FROM cell_parsed WHERE path NOT IN (SELECT path FROM cell_rejected)
)"""
