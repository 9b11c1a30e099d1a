"""Reference DuckDB SQL for parsing source files, used by the tests to verify Spark results."""

from __future__ import annotations

from tallyhouse import tables
from tallyhouse.sources.archive import ARCHIVES_BY_TABLE
from tallyhouse.tables import Table

_NULL_MARKERS_SQL = "('', 'NA', 'NULL', 'NaN')"

# The cp1252 characters for bytes 0x80 to 0x9F, with U+FFFD for the five undefined bytes.
_CP1252_BLOCK = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")
_CP1252_DECODE_SQL = f"""
array_to_string([CASE WHEN b BETWEEN 128 AND 159 THEN substr('{_CP1252_BLOCK}', b - 127, 1)
                      ELSE chr(b) END
                 FOR b IN [('0x' || h)::INT FOR h IN regexp_extract_all(hex(line), '..')]], '')
"""


def field_pattern(separator: str) -> str:
    """Return a regex matching a raw field (group 1) and its trailing separator."""
    return f'("([^"]|"")*"|[^"{separator}]*){separator}'


def _fields_sql(text: str, separator: str) -> str:
    pattern = field_pattern(separator)
    return f"""CASE WHEN regexp_full_match({text} || '{separator}', '({pattern})*') THEN
      [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
       FOR f IN regexp_extract_all({text} || '{separator}', '{pattern}', 1)] END"""


def split_lines_sql(table: Table) -> str:
    """Build SQL for the `text` and `fields` of a table's non-empty lines, each null if malformed."""
    separator = "," if table in (tables.OPENING_BALANCES, tables.FORM_101_COPY) else ";"
    if table.name in ARCHIVES_BY_TABLE:
        lines_sql = f"SELECT file_name, line_no, line AS text FROM {ARCHIVES_BY_TABLE[table.name]}"
        lines_sql += " WHERE line <> ''"
    else:
        text = "try(decode(line))"
        if table.name == tables.CURRENCIES.name:
            text = f"CASE WHEN NOT contains({_CP1252_DECODE_SQL}, chr(65533)) THEN {_CP1252_DECODE_SQL} END"
        lines_sql = f"""SELECT file_name, line_no, {text} AS text FROM lookup_csv
                    WHERE file_name = '{table.name}.csv' AND octet_length(line) > 0"""
    return f"SELECT *, {_fields_sql('text', separator)} AS fields FROM ({lines_sql})"


def value_sql(text: str, data_type: str) -> str:
    if data_type == "string":
        return text
    if data_type != "date":
        pattern = (
            r"-?[0-9]+(\.[0-9]+)?" if data_type.startswith("decimal") else "-?[0-9]+"
        )
        return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {data_type}) END"
    date_formats = {r"\d{4}-\d\d-\d\d": "%Y-%m-%d"}
    date_formats |= {
        rf"\d\d?[{sep}]\d\d?[{sep}]\d{{4}}": f"%d{sep}%m{sep}%Y" for sep in ".-/"
    }
    cases = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{date_format}')::DATE"
        for pattern, date_format in date_formats.items()
    )
    return f"CASE WHEN contains({text}, '0000') THEN NULL {cases} END"


def parsed_sql(table: Table, lines_sql: str | None = None) -> str:
    """Build SQL that parses each line's values, with `reason` and `column_name` for rejects."""
    values, error_cases = [], []
    for position, column in enumerate(table.schema, start=1):
        data_type = column.dataType.simpleString()
        text = (
            f"fields[{position}]"
            if data_type == "string"
            else f"trim(fields[{position}], ' ')"
        )
        value = value_sql(text, data_type)
        values.append(
            f"CASE WHEN {text} NOT IN {_NULL_MARKERS_SQL} THEN {value} END AS {column.name}"
        )
        error_cases.append(
            f"WHEN {text} NOT IN {_NULL_MARKERS_SQL} AND {value} IS NULL THEN '{column.name}'"
        )
    return f"""
    SELECT file_name, line_no, {", ".join(values)},
           CASE WHEN len(fields) > {len(values)} THEN NULL {" ".join(error_cases)} END AS column_name,
           CASE WHEN text IS NULL THEN 'bad_encoding' WHEN fields IS NULL THEN 'bad_quote'
                WHEN len(fields) > {len(values)} THEN 'surplus_fields'
                WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
    FROM ({lines_sql or split_lines_sql(table)})
    """


def loaded_sql(table: Table, *leading_cols: str) -> str:
    columns = ", ".join([*leading_cols, *table.columns])
    return f"SELECT {columns} FROM ({parsed_sql(table)}) WHERE line_no > 1 AND reason IS NULL"


def valid_headers_sql(table: Table) -> str:
    """Build SQL for the `names` in each header that contains every table column exactly once."""
    conditions = (
        f"len([n FOR n IN fields IF n = '{name}']) = 1" for name in table.columns
    )
    return f"""
    SELECT file_name, fields AS names FROM ({split_lines_sql(table)})
    WHERE line_no = 1 AND {" AND ".join(conditions)}
    """


def loaded_by_header_sql(table: Table) -> str:
    """Build SQL for the valid rows of files with valid headers, mapping fields to columns by name.

    Each row includes its file name and line number.
    """
    reordered_sql = f"""
    SELECT file_name, line_no, text,
           [fields[list_position(names, name)] FOR name IN {table.columns}] AS fields
    FROM ({split_lines_sql(table)}) l JOIN ({valid_headers_sql(table)}) USING (file_name)
    WHERE line_no > 1 AND len(l.fields) <= len(names)
    """
    return f"FROM ({parsed_sql(table, reordered_sql)}) WHERE reason IS NULL"


_IS_INTEGER_SQL = (
    "regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL"
)
_TYPE_INFERENCE_SQL = rf"""
CASE WHEN bool_and({_IS_INTEGER_SQL}) FILTER (v IS NOT NULL) THEN 'bigint'
     WHEN bool_and({_IS_INTEGER_SQL} OR regexp_full_match(v, '-?[0-9]+\.[0-9]+')) FILTER (v IS NOT NULL)
     THEN 'double' ELSE 'string' END
"""


def undeclared_summary_sql(archive: str, separator: str) -> str:
    """Build SQL for the control totals of archived files loaded by header with inferred types.

    To find multiline records, each line with an odd number of quotes starts a candidate that ends
    at the next such line. Consecutive valid candidates overlap by one line, so only every other
    one is accepted as a record.
    """

    def split_fields_sql(text: str) -> str:
        return _fields_sql(rf"regexp_replace({text}, '\r$', '')", separator)

    return f"""
    WITH files AS (
      SELECT file_name, string_split(
        string_agg(coalesce(line, '') || chr(13), chr(10) ORDER BY line_no), chr(10)) AS texts
      FROM (SELECT file_name, unnest(range(1, max(line_no) + 1)) AS line_no
            FROM {archive} GROUP BY file_name)
      LEFT JOIN {archive} USING (file_name, line_no) GROUP BY file_name
    ), lines AS MATERIALIZED (
      SELECT file_name, unnest(texts) AS text, generate_subscripts(texts, 1) AS n FROM files
    ), odd AS (
      SELECT file_name, n, lead(n) OVER in_file AS last_n, row_number() OVER in_file AS turn
      FROM lines WHERE len(string_split(text, '"')) % 2 = 0
      WINDOW in_file AS (PARTITION BY file_name ORDER BY n)
    ), tries AS MATERIALIZED (
      SELECT *, {split_fields_sql("joined")} AS fields FROM (
        SELECT o.*, string_agg(l.text, chr(10) ORDER BY l.n) AS joined
        FROM odd o JOIN lines l ON l.file_name = o.file_name AND l.n BETWEEN o.n AND last_n
        GROUP BY ALL)
    ), headers AS MATERIALIZED (
      SELECT file_name, coalesce(fields, {split_fields_sql("text")}) AS names
      FROM lines LEFT JOIN tries USING (file_name, n)
      WHERE n = 1 AND len(list_distinct(names)) = len(names) AND NOT list_contains(names, '')
    ), spanning AS MATERIALIZED (
      FROM (SELECT *, turn - row_number() OVER (PARTITION BY file_name ORDER BY n) AS run
            FROM tries JOIN headers USING (file_name) WHERE len(fields) <= len(names))
      QUALIFY row_number() OVER (PARTITION BY file_name, run ORDER BY n) % 2 = 1
    ), records AS (
      FROM (SELECT file_name, n, fields FROM spanning
            UNION ALL
            SELECT file_name, n, {split_fields_sql("text")} FROM lines l
            ANTI JOIN spanning s ON l.file_name = s.file_name AND l.n BETWEEN s.n AND last_n
            WHERE text NOT IN ('', chr(13)))
      JOIN headers USING (file_name) WHERE n > 1 AND len(fields) <= len(names)
    ), cells AS (
      SELECT column_name, n, fields[list_position(names, column_name)] AS field,
             CASE WHEN field NOT IN {_NULL_MARKERS_SQL} THEN field END AS text,
             CASE WHEN trim(field, ' ') NOT IN {_NULL_MARKERS_SQL} THEN trim(field, ' ') END AS v
      FROM (SELECT DISTINCT unnest(names) AS column_name FROM headers) LEFT JOIN records ON true
    ), figures AS (
      SELECT column_name, {_TYPE_INFERENCE_SQL} AS inferred_type, count(n) AS records,
             count(text) AS texts, count(v) AS numbers, fsum(TRY_CAST(v AS DOUBLE)) AS total,
             sum(length(text))::BIGINT AS code_points
      FROM cells GROUP BY column_name)
    SELECT column_name, inferred_type,
           records - if(inferred_type = 'string', texts, numbers) AS null_count,
           records - null_count AS value_count,
           if(inferred_type = 'string', NULL, total) AS number_sum,
           if(inferred_type = 'string', code_points, NULL) AS text_length
    FROM figures
    """


def _column_profile_sql(table: Table) -> str:
    return f"""
    WITH split AS (FROM ({split_lines_sql(table)}) WHERE fields IS NOT NULL),
      header AS (
        SELECT file_name, len(fields) AS width, unnest(fields) AS column_name,
               generate_subscripts(fields, 1) AS position
        FROM split WHERE line_no = 1),
      cells AS (
        SELECT h.*, d.line_no, CASE WHEN trim(d.fields[position], ' ') NOT IN {_NULL_MARKERS_SQL}
                                    THEN trim(d.fields[position], ' ') END AS v
        FROM header h LEFT JOIN split d
          ON d.file_name = h.file_name AND d.line_no > 1 AND len(d.fields) <= width)
    SELECT '{ARCHIVES_BY_TABLE[table.name]}' AS source_table, file_name, position::INT AS position,
           column_name,
           {_TYPE_INFERENCE_SQL} AS inferred_type,
           count(line_no) - count(v) AS null_count, count(v) AS value_count
    FROM cells GROUP BY file_name, position, column_name
    """


INFERRED_TYPES_SQL = " UNION ALL ".join(
    f"FROM ({_column_profile_sql(table)})"
    for table in (tables.POSTINGS, tables.OPENING_BALANCES, tables.ACCOUNTS)
)
