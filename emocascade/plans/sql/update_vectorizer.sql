-- Months of each term with its document frequency so far. Terms are the words and shifted bigrams of corpus_ngrams.
WITH d AS (
  SELECT row_id, CAST(date_trunc('month', created_utc) AS DATE) AS month,
         regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w
  FROM annotations
), t AS (
  SELECT month, row_id,
         CASE WHEN len(w) >= 2 THEN w || [''] || [w[k] || ' ' || w[k + 1] FOR k IN range(1, len(w) - 1)] ELSE w END AS terms
  FROM d
), n AS (
  SELECT month, sum(count(*)) OVER (ORDER BY month) AS n_docs FROM d GROUP BY month
), f AS (
  SELECT month, term, count(*) AS own FROM (SELECT month, row_id, unnest(list_distinct(terms)) AS term FROM t) GROUP BY month, term
), c AS (
  SELECT month, term, sum(own) OVER (PARTITION BY term ORDER BY month) AS df FROM f
)
SELECT month, term, CAST(n_docs AS BIGINT) AS n_docs, CAST(df AS BIGINT) AS df, ln(n_docs / (1.0 + df)) AS idf
FROM c JOIN n USING (month)
