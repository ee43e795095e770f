"""Independent DuckDB reference queries that give the tests expected results for the `survey` pipelines."""

_HEADERS = {
    "response_id": "ResponseId",
    "years_code": "YearsCode",
    "years_code_pro": "YearsCodePro",
    "country": "Country",
    "ed_level": "EdLevel",
    "language_have_worked_with": "LanguageHaveWorkedWith",
    "database_have_worked_with": "DatabaseHaveWorkedWith",
    "language_want_to_work_with": "LanguageWantToWorkWith",
    "database_want_to_work_with": "DatabaseWantToWorkWith",
    "ai_select": "AISelect",
    "remarks": "Remarks",
}
_ANSWER_COLUMNS = list(_HEADERS)[1:9]
_YEARS = _ANSWER_COLUMNS[:2]
_LISTS = _ANSWER_COLUMNS[4:]

_CELLS = ", ".join(
    f"CASE WHEN NOT malformed THEN nullif(cells[list_position(header, '{header}')], '') END AS {name}"
    for name, header in _HEADERS.items()
)
_CSV = rf"""
texts AS (
    SELECT file_path, list_filter(regexp_split_to_array(content, '\r?\n'), lambda x: regexp_matches(x, '\S')) AS lines
    FROM survey_files
),
parsed AS MATERIALIZED (
    SELECT file_path, regexp_replace(file_path, '/[^/]*$', '') AS folder, number,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
               lambda x: CASE WHEN x LIKE '"%' THEN regexp_replace(x[2:-2], '\\(.)', '\1', 'g') ELSE x END) AS cells
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM texts)
),
headers AS (SELECT file_path, folder, cells AS header FROM parsed WHERE number = 1),
records AS (
    SELECT *, len(cells) <> len(header) AS malformed FROM parsed JOIN headers USING (file_path, folder) WHERE number > 1
),
uploaded AS (SELECT file_path, malformed, {_CELLS} FROM records),
cell_values AS (
    SELECT * FROM (SELECT folder, unnest(header) AS column_name, unnest(cells) AS v, NULL AS file_path
                   FROM records WHERE NOT malformed) WHERE v NOT IN ('', 'NA')
    UNION ALL SELECT folder, unnest(header), NULL, file_path FROM headers
)"""
_DATA_TYPE = r"""CASE WHEN bool_and(regexp_full_match(v, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?\d{1,18}(\.\d+)?')) THEN 'double' ELSE 'string' END"""

_PARSE_INTEGER = (
    r"TRY_CAST(regexp_extract({}, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER)"
)
_HAS_MISSING_ANSWER = " OR ".join(
    f"coalesce({name}, '') IN ('', 'NA')" for name in _ANSWER_COLUMNS
)
_HAS_TOO_MANY_ITEMS = " OR ".join(
    f"len(string_split({name}, ';')) >= 10" for name in _LISTS
)
_IS_VALID = f"NOT ({_HAS_MISSING_ANSWER} OR {_HAS_TOO_MANY_ITEMS} OR ed_level = 'Something else')"
_TYPED_COLUMNS = ", ".join(
    [f"{_PARSE_INTEGER.format(name)} AS {name}" for name in _YEARS]
    + ["country", "ed_level"]
    + [f"string_split({name}, ';') AS {name}" for name in _LISTS]
)

# SQL template that unnests the four list columns of `{table}` into one row per item.
LIST_ITEMS = " UNION ALL ".join(
    f"SELECT '{bridge}' AS bridge, '{name[:8]}' AS kind, response_id, country, unnest({name}) AS name FROM {{table}}"
    for bridge, name in zip(("lah", "dah", "law", "daw"), _LISTS)
)
COMPLETE_ANSWERS = f"""
complete AS (SELECT * FROM survey_processed WHERE COLUMNS(*) IS NOT NULL),
people AS (SELECT DISTINCT * FROM complete),
items AS ({LIST_ITEMS.format(table="complete")}),
names AS (
    SELECT 'country' AS kind, country AS name FROM complete UNION SELECT kind, name FROM items WHERE name IS NOT NULL
),
ids AS (SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY name))::INTEGER AS id FROM names),
mentions AS (
    SELECT response_id, country, kind, name, bool_or(bridge LIKE '%h') AS have, bool_or(bridge LIKE '%w') AS want
    FROM items WHERE name IS NOT NULL GROUP BY ALL
)"""

UPLOADED_RECORDS = f"WITH {_CSV} SELECT * FROM uploaded"

UPLOADED_COLUMNS = rf"""
WITH {_CSV}
SELECT column_name, lower(column_name[1] || regexp_replace(column_name[2:], '([A-Z])', '_\1', 'g')) AS snake_name,
       {_DATA_TYPE} AS data_type, count(v) AS n_values, count(file_path) AS n_files,
       list(DISTINCT folder ORDER BY folder) AS folders
FROM cell_values GROUP BY column_name"""

SCHEMA_DRIFT = f"""
WITH {_CSV},
types AS (SELECT folder, column_name, {_DATA_TYPE} AS data_type FROM cell_values GROUP BY folder, column_name),
folders AS (
    SELECT folder, lag(folder) OVER (ORDER BY folder) AS earlier
    FROM (SELECT DISTINCT regexp_replace(file_path, '/[^/]*$', '') AS folder FROM survey_files)
),
past AS (SELECT f.folder, column_name, data_type AS previous_type FROM folders f JOIN types t ON t.folder = f.earlier)
SELECT folder, column_name, data_type, previous_type,
       CASE WHEN previous_type IS NULL THEN 'added' WHEN data_type IS NULL THEN 'removed'
            WHEN data_type = previous_type THEN 'same' ELSE 'retyped' END AS change
FROM types FULL JOIN past USING (folder, column_name)"""

CLEANED_UPLOADS = f"WITH {_CSV} SELECT {_TYPED_COLUMNS} FROM uploaded WHERE {_IS_VALID}"

CLEANED_UPLOADS_BY_FILE = (
    f"WITH {_CSV} SELECT file_path, {_TYPED_COLUMNS} FROM uploaded WHERE {_IS_VALID}"
)

LOADED_UPLOADS = f"""
SELECT * REPLACE ({", ".join(f"list_sort(list_distinct({name})) AS {name}" for name in _LISTS)})
FROM ({CLEANED_UPLOADS}) WHERE years_code IS NOT NULL AND years_code_pro IS NOT NULL"""

PROCESSED_AFTER_APPEND = f"""
SELECT * FROM survey_processed UNION ALL BY NAME SELECT response_id, {_TYPED_COLUMNS} FROM survey_responses WHERE {_IS_VALID}"""

_USED_NAMES = " UNION ALL ".join(
    f"SELECT '{bridge}', '{name[:8]}', unnest({name}), years_code FROM answers"
    for bridge, name in zip(("lah", "dah", "law", "daw"), _LISTS)
)
REFRESHED_NAME_TOTALS = f"""
WITH answers AS (SELECT * FROM ({PROCESSED_AFTER_APPEND}) WHERE COLUMNS(*) IS NOT NULL),
uses(table_name, kind, name, years_code) AS (
    SELECT 'answers', 'country', country, years_code FROM answers UNION ALL {_USED_NAMES}
)
SELECT table_name, (dense_rank() OVER (PARTITION BY kind ORDER BY name))::INTEGER AS id, name,
       count(*) AS n_rows, sum(years_code)::BIGINT AS years_sum
FROM uses WHERE name IS NOT NULL GROUP BY table_name, kind, name"""

DROP_REASONS = f"""
SELECT response_id, survey_year,
       CASE WHEN {_HAS_MISSING_ANSWER} THEN 'missing_answer' WHEN {_HAS_TOO_MANY_ITEMS} THEN 'long_list'
            WHEN ed_level = 'Something else' THEN 'excluded_education'
            WHEN {" OR ".join(f"{_PARSE_INTEGER.format(name)} IS NULL" for name in _YEARS)} THEN 'bad_years'
            ELSE 'kept' END AS outcome
FROM survey_responses"""

MISSING_PROFILE = """
SELECT survey_year, column_name, count(*) FILTER (v IS NULL) AS n_null, count(*) FILTER (v = '') AS n_empty,
       count(*) FILTER (v = 'NA') AS n_na, count(*) FILTER (v NOT IN ('', 'NA')) AS n_present
FROM survey_responses UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (response_id, survey_year))))
GROUP BY ALL"""

COUNTRY_DIMENSION = (
    f"WITH {COMPLETE_ANSWERS} SELECT name, id FROM ids WHERE kind = 'country'"
)

TECHNOLOGY_DIMENSIONS = (
    f"WITH {COMPLETE_ANSWERS} SELECT * FROM ids WHERE kind <> 'country'"
)

WRITE_IN_DIMENSION = """
SELECT name, (row_number() OVER (ORDER BY name))::INTEGER AS id, count(DISTINCT response_id) AS n_responses
FROM (SELECT response_id, unnest(string_split(other_tools, ';')) AS name
      FROM survey_responses WHERE other_tools NOT IN ('', 'NA'))
GROUP BY name"""

_INCOMING_ITEMS = " UNION ".join(
    f"SELECT '{name[:8]}', unnest(string_split({name}, ';')) FROM survey_responses WHERE {name} NOT IN ('', 'NA')"
    for name in _LISTS
)
MERGED_DIMENSIONS = f"""
WITH {COMPLETE_ANSWERS},
incoming AS (
    SELECT 'country' AS kind, country AS name FROM survey_responses WHERE country NOT IN ('', 'NA')
    UNION {_INCOMING_ITEMS}
)
SELECT kind AS dimension, name, (row_number() OVER (PARTITION BY kind ORDER BY ids.id NULLS LAST, name))::INTEGER AS id,
       ids.id IS NULL AS is_new, (row_number() OVER (PARTITION BY kind ORDER BY name))::INTEGER AS rebuilt_id
FROM ids FULL JOIN incoming USING (kind, name)"""

ANSWER_FACTS = f"""
WITH {COMPLETE_ANSWERS}
SELECT response_id, years_code, years_code_pro, id AS country_id, ed_level
FROM complete JOIN ids ON kind = 'country' AND name = country"""

ANSWER_BRIDGES = f"""
WITH {COMPLETE_ANSWERS} SELECT bridge, response_id, id AS item_id FROM items LEFT JOIN ids USING (kind, name)"""

KEY_VIOLATIONS = f"""
WITH {COMPLETE_ANSWERS}
SELECT 'answers' AS table_name, 'duplicate_key' AS violation, response_id, NULL::VARCHAR AS item, count(*) AS n_rows
FROM complete GROUP BY response_id HAVING count(*) > 1
UNION ALL
SELECT bridge, CASE WHEN name IS NULL THEN 'null_key' ELSE 'duplicate_key' END, response_id, name, count(*)
FROM items GROUP BY bridge, response_id, name HAVING count(*) > 1 OR name IS NULL"""

LOADED_TABLE_TOTALS = f"""
WITH {COMPLETE_ANSWERS},
copies AS (SELECT response_id, count(*) AS n FROM complete GROUP BY ALL),
parts AS (
    SELECT kind AS part, 1 AS loaded, id, 0 AS rejected FROM ids
    UNION ALL SELECT 'fact', 1, id, 0 FROM complete JOIN ids ON kind = 'country' AND name = country
    UNION ALL SELECT bridge, if(id IS NULL, 0, n), id, count(*) - if(id IS NULL, 0, n)
    FROM items LEFT JOIN ids USING (kind, name) JOIN copies USING (response_id) GROUP BY bridge, response_id, id, n
),
wanted(part, table_name) AS (
    VALUES ('country', 'countries'), ('language', 'languages'), ('database', 'databases'), ('fact', 'answers'),
           ('lah', 'answer_languages_have'), ('law', 'answer_languages_want'),
           ('dah', 'answer_databases_have'), ('daw', 'answer_databases_want')
)
SELECT table_name, coalesce(sum(loaded), 0)::BIGINT AS n_rows, coalesce(sum(loaded * id), 0)::BIGINT AS id_sum,
       coalesce(sum(rejected), 0)::BIGINT AS n_rejected
FROM wanted LEFT JOIN parts USING (part) GROUP BY table_name"""

POPULARITY_BY_COUNTRY = f"""
WITH {COMPLETE_ANSWERS}
SELECT country, kind, name, count(*) FILTER (have) AS n_have, count(*) FILTER (want) AS n_want, n_respondents,
       n_have / n_respondents AS share_have
FROM mentions JOIN (SELECT country, count(*) AS n_respondents FROM people GROUP BY ALL) USING (country)
GROUP BY country, kind, name, n_respondents"""

TECHNOLOGY_RETENTION = f"""
WITH {COMPLETE_ANSWERS}
SELECT kind, name, count(*) FILTER (have AND want) AS n_stay, count(*) FILTER (NOT want) AS n_leave,
       count(*) FILTER (NOT have) AS n_adopt, n_stay / nullif(n_stay + n_leave, 0) AS stay_share
FROM mentions GROUP BY kind, name"""

LANGUAGE_DATABASE_PAIRS = f"""
WITH {COMPLETE_ANSWERS},
used AS (SELECT *, count(*) OVER (PARTITION BY kind, name) AS n FROM mentions WHERE have)
SELECT l.name AS language_name, d.name AS database_name, count(*) AS n_both,
       count(*) * (SELECT count(*) FROM people) / (l.n * d.n) AS lift
FROM used l JOIN used d ON l.response_id = d.response_id AND l.kind = 'language' AND d.kind = 'database'
GROUP BY l.name, d.name, l.n, d.n"""

EXPERIENCE_BY_EDUCATION = f"""
WITH {COMPLETE_ANSWERS}
SELECT country, ed_level, count(*) AS n_respondents, avg(years_code) AS mean_years_code,
       avg(years_code_pro) AS mean_years_code_pro, median(years_code_pro::DOUBLE) AS median_years_code_pro
FROM people GROUP BY country, ed_level"""

LANGUAGE_FLOW_SCORES = f"""
WITH RECURSIVE {COMPLETE_ANSWERS},
languages AS (SELECT name, count(*) OVER () AS n FROM names WHERE kind = 'language'),
flows AS (
    SELECT a.name AS source, b.name AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.name) AS share
    FROM mentions a JOIN mentions b USING (response_id, kind)
    WHERE kind = 'language' AND a.have AND NOT b.have GROUP BY a.name, b.name
),
steps AS MATERIALIZED (
    SELECT name AS source, target, coalesce(share, 1) AS share FROM languages LEFT JOIN flows ON source = name
    UNION ALL SELECT name, name, 0 FROM languages
),
scores(iteration, name, n, score) AS (
    SELECT 0, name, n, 1 / n FROM languages
    UNION ALL
    SELECT * FROM (
        SELECT iteration + 1, target, n,
               0.15::DOUBLE / n + 0.85 * (received + coalesce(sum(received) FILTER (target IS NULL) OVER (), 0) / n)
        FROM (SELECT iteration, target, n, sum(score * share) AS received
              FROM scores JOIN steps ON source = name WHERE iteration < 20 GROUP BY ALL)
    ) WHERE target IS NOT NULL
)
SELECT name, score FROM scores WHERE iteration = 20"""
