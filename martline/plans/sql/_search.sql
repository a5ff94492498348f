-- The day's wide rows with their tokens, and the keyword's distinct tokens.
day_rows AS (
  SELECT *, regexp_extract_all(lower(sku_name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS tokens
  FROM wide WHERE create_date = DATE '<<day>>'
),
kw AS (SELECT list_distinct(regexp_extract_all(lower('<<keyword>>'), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) AS q),
matches AS (SELECT d.* FROM day_rows d, kw WHERE len(kw.q) > 0 AND list_has_all(d.tokens, kw.q)),
collection AS (SELECT CAST(count(*) AS DOUBLE) AS n_docs, CAST(avg(len(tokens)) AS DOUBLE) AS avgdl FROM day_rows),
kw_terms AS (SELECT unnest(q) AS t FROM kw),
doc_freq AS (
  SELECT k.t, count(d.detail_id) AS n FROM kw_terms k LEFT JOIN day_rows d ON list_contains(d.tokens, k.t) GROUP BY k.t
),
scores AS (
  SELECT m.detail_id,
         sum(ln(1 + (c.n_docs - f.n + 0.5) / (f.n + 0.5)) * tf.tf * 2.2
             / (tf.tf + 1.2 * (0.25 + 0.75 * len(m.tokens) / c.avgdl))) AS score
  FROM matches m CROSS JOIN doc_freq f CROSS JOIN collection c,
       LATERAL (SELECT CAST(len(list_filter(m.tokens, lambda x: x = f.t)) AS DOUBLE) AS tf) tf
  GROUP BY m.detail_id
),
ranked AS (SELECT detail_id, score, CAST(row_number() OVER (ORDER BY score DESC, detail_id) AS INTEGER) AS rank FROM scores)
