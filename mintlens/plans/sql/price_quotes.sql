-- Price samples from distinct status-200 quote replies that hold an entry for their mint.
WITH r AS (
  SELECT DISTINCT * FROM quote_replies
),
ok AS (
  SELECT mint, observed_at, json_extract(body, '$.data') AS d FROM r
  WHERE status = 200 AND json_valid(body)
)
SELECT mint, observed_at AS "timestamp",
       coalesce(TRY_CAST(json_extract_string(d, '$."' || mint || '".price') AS DOUBLE), 0.0)
         AS price_usd,
       coalesce(TRY_CAST(json_extract_string(d, '$."' || mint || '".price') AS DOUBLE), 0.0)
         / 50.0 AS price_sol
FROM ok
WHERE json_type(d) = 'OBJECT' AND list_contains(json_keys(d), mint)
