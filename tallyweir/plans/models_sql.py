"""Independent DuckDB reference queries for testing the pipelines in `models`."""

_REQUESTS = """
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS j
    FROM embed_requests
),
requests AS (
    SELECT record_id, file_path,
           CASE WHEN j IS NULL THEN 'bad_json' WHEN json_type(j, '$.inputs') = 'ARRAY' THEN 'list'
                WHEN json_type(j, '$.inputs') = 'VARCHAR' THEN 'string' ELSE 'no_inputs' END AS form,
           CASE form WHEN 'string' THEN [j ->> '$.inputs']
                     WHEN 'list' THEN [x ->> '$' FOR x IN json_extract(j, '$.inputs[*]') IF json_type(x) = 'VARCHAR']
           END AS sentences
    FROM objects
)"""

_WORDS = "lower(unnest(regexp_extract_all({}, '[A-Za-z0-9]+')))"

_SENTENCE_VECTOR_ELEMENTS = f"""{_REQUESTS},
sentences AS (
    SELECT record_id, generate_subscripts(sentences, 1) - 1 AS position, unnest(sentences) AS sentence FROM requests
),
known AS (
    SELECT record_id, position, generate_subscripts(weights, 1) AS k, unnest(weights) AS w
    FROM (SELECT *, {_WORDS.format("sentence")} AS token FROM sentences) JOIN model_vocab USING (token)
),
slots AS (
    SELECT record_id, position, unnest(generate_series(1, (SELECT max(len(weights)) FROM model_vocab))) AS k
    FROM sentences
),
elements AS (
    SELECT record_id, position, k, count(w) AS n_tokens, coalesce(avg(w), 0) AS x
    FROM slots LEFT JOIN known USING (record_id, position, k) GROUP BY ALL
)"""

PARSED_REQUESTS = f"WITH {_REQUESTS} SELECT * FROM requests"

SENTENCE_VECTORS = f"""
WITH {_SENTENCE_VECTOR_ELEMENTS}
SELECT record_id, position::INTEGER AS position, n_tokens::INTEGER AS n_tokens, list(x::FLOAT ORDER BY k) AS embedding
FROM elements GROUP BY ALL"""

RECORD_VECTORS = f"""
WITH {_SENTENCE_VECTOR_ELEMENTS},
pooled AS (
    SELECT record_id, list(x::FLOAT ORDER BY k) AS embeddings
    FROM (SELECT record_id, k, avg(x) AS x FROM elements GROUP BY ALL) GROUP BY ALL
)
SELECT record_id, coalesce(len(sentences), 0)::INTEGER AS n_sentences, embeddings
FROM requests LEFT JOIN pooled USING (record_id)"""

LINE_VECTORS = f"""
WITH lines(record_id, file_path, line_number, body) AS MATERIALIZED (
    SELECT row_number() OVER (), file_path, row_number() OVER (PARTITION BY file_path ORDER BY record_id, place), line
    FROM (SELECT record_id, file_path, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(body, chr(10)) AS parts FROM embed_requests))
)
SELECT file_path, line_number, n_sentences, embeddings
FROM lines JOIN ({RECORD_VECTORS.replace("embed_requests", "lines")}) USING (record_id)"""

LABEL_MEAN_VECTORS = """
SELECT label, position::INTEGER AS position, count(*) FILTER (NOT isnan(x)) AS n_values,
       avg(x::DOUBLE) FILTER (NOT isnan(x)) AS mean
FROM (SELECT label, generate_subscripts(embedding, 1) - 1 AS position, unnest(embedding) AS x FROM embeddings)
WHERE label IS NOT NULL GROUP BY ALL"""

_SINGLE_LINE_EXPR = r"""
regexp_replace(regexp_replace({}, '[\t\r\n]', '', 'g'), '^[\pZ\x0b\x0c\x85]+|[\pZ\x0b\x0c\x85]+$', '', 'g')"""

CLEANED_ASSISTANT_TURNS = f"""
SELECT conv_id, turn, {_SINGLE_LINE_EXPR.format("text")} AS cleaned FROM conversations WHERE role = 'assistant'"""

PROMPT_CLASSES = f"""
WITH prompts AS (SELECT DISTINCT * FROM prompt_requests),
scored AS (
    SELECT request_id, count(*) AS n, [avg(weights[1]), avg(weights[2]), avg(weights[3]), avg(weights[4])] AS scores
    FROM (SELECT request_id, {_WORDS.format("inputs")} AS token FROM prompts) JOIN model_vocab USING (token)
    GROUP BY request_id
)
SELECT request_id, ts, coalesce(n, 0)::INTEGER AS n_tokens, list_position(scores, list_max(scores)) - 1 AS label,
       list_max(scores) AS score
FROM prompts LEFT JOIN scored USING (request_id)"""

CITATIONS_WITH_TIMESTAMPS = rf"""
WITH RECURSIVE prompts AS (SELECT DISTINCT * FROM prompt_requests),
pieces AS (
    SELECT request_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (SELECT request_id, regexp_extract_all(inputs || ' [START_REF]', '[^ \t\r\n]+') AS parts FROM prompts)
),
starts AS (
    SELECT request_id, k, sum(w) AS w, arg_max(token, place) AS token
    FROM (SELECT *, generate_subscripts(weights, 1) AS k, unnest(weights) AS w
          FROM pieces JOIN model_vocab USING (token))
    GROUP BY ALL
),
moves AS MATERIALIZED (
    SELECT a.token, a.place, b.token AS next, b.special, b.weights::DOUBLE[] AS weights
    FROM (SELECT token, unnest(successors) AS next, generate_subscripts(successors, 1) AS place FROM model_vocab) a
    JOIN model_vocab b ON b.token = a.next
),
steps(request_id, n, token, context, shown) AS (
    SELECT request_id, 0, token, list(w ORDER BY k), []::VARCHAR[] FROM starts GROUP BY request_id, token
    UNION ALL
    SELECT request_id, n + 1, next, list_transform(context, lambda x, i: x + weights[i]),
           if(special, shown, list_append(shown, next))
    FROM steps JOIN moves USING (token) WHERE n < 20
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY list_dot_product(context, weights) DESC, place) = 1
),
finished AS (SELECT request_id, max(n) AS n_new_tokens, arg_max(shown, n) AS shown FROM steps GROUP BY ALL)
SELECT request_id, ts, {_SINGLE_LINE_EXPR.format("array_to_string(shown, ' ')")} AS citation, n_new_tokens
FROM prompts LEFT JOIN finished USING (request_id)"""

CITATIONS = f"SELECT * EXCLUDE (ts) FROM ({CITATIONS_WITH_TIMESTAMPS})"
