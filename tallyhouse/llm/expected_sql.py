"""Reference DuckDB queries that the tests use to validate the Spark corpus results."""

from tallyhouse.llm.decontamination import UNSPACED_SCRIPT_RANGES

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH words AS MATERIALIZED (
  SELECT is_item, id, regexp_extract_all(
    regexp_replace(lower(text), '[{UNSPACED_SCRIPT_RANGES}]', ' \0 ', 'g'), '[\pL\pM\pN]+') AS w
  FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents)
), shingles AS MATERIALIZED (
  SELECT DISTINCT is_item, id,
         unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS shingle
  FROM words, (SELECT DISTINCT least(len(w), 5) AS n FROM words WHERE is_item AND len(w) > 0)
  WHERE NOT is_item OR n = least(len(w), 5)
), items AS (
  SELECT id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared_shingles, item_shingles,
       count(*) / item_shingles AS containment
FROM shingles d JOIN items i USING (shingle) WHERE NOT is_item
GROUP BY d.id, i.id, item_shingles HAVING 100 * count(*) >= 80 * item_shingles
"""

# The license scan columns that depend only on the base phrases.
BASE_PHRASE_POSITIONS_SQL = r"""
WITH words AS MATERIALIZED (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents
), phrases(label, phrase) AS (
  VALUES ('mit', ['under', 'the', 'mit', 'license']), ('cc-by-nc', ['cc', 'by', 'nc']),
         ('apache-2', ['apache', 'license', 'version', '2'])
), places AS (
  SELECT doc_id, label,
         unnest([i FOR i IN range(len(w)) IF w[i + 1:i + len(phrase)] = phrase]) AS place
  FROM words JOIN phrases ON list_contains(w, phrase[1])
)
SELECT doc_id, len(w) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(w)
"""

DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
  FROM words WHERE len(w) > 0
), sizes AS MATERIALIZED (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT a, b
  FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
  JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS MATERIALIZED (
  SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
  FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

INFILLING_DIGESTS_SQL = """
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS body,
         regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
         [('0x' || sha256('1:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
  FROM documents
), cut AS (
  SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
         greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
         CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
              WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
         coalesce(array_to_string(units[1:a], ''), '') AS prefix,
         coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
         coalesce(array_to_string(units[b + 1:n], ''), '') AS suffix
  FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w
  FROM documents
), judged AS (
  SELECT doc_id, part, concat(
    if(len(w) < 100, 'A', ''),
    if(100 * len(list_distinct(w)) < 80 * len(w), 'B', ''),
    if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
    if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
    if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
  FROM texts
), kinds AS MATERIALIZED (
  SELECT part, failed, count(*) AS n,
         count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
         count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
  FROM judged GROUP BY ALL
), orders(filter_order) AS (
  SELECT '' UNION ALL
  SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) t(letter)
  WHERE NOT contains(filter_order, letter)
), steps AS (
  SELECT *, filter_order[step] AS letter,
         coalesce([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])][1], 6) AS gone
  FROM kinds, orders, range(1, 6) t(step) WHERE length(filter_order) = 5
), report AS (
  SELECT part, filter_order, step::INT AS step, letter,
         sum(if(gone > step, n, 0))::BIGINT AS kept, sum(if(gone = step, n, 0))::BIGINT AS removed,
         sum(if(gone < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
         sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
         sum(if(gone = step, good, 0))::BIGINT AS good_lost,
         sum(if(gone = step, toxic, 0))::BIGINT AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM report
"""
