-- Task and coin outcome counts per collector run.
WITH c AS (
  SELECT listing_run, coin_id, bool_or(status = 'ok') AS ok,
         bool_or(status = 'insufficient') AS short,
         bool_or(status IN ('insufficient', 'error')) AS failed,
         count(*) FILTER (WHERE status = 'ok') AS t_ok,
         count(*) FILTER (WHERE status = 'insufficient') AS t_short,
         count(*) FILTER (WHERE status = 'error') AS t_error
  FROM ingest_outcomes GROUP BY listing_run, coin_id
)
SELECT listing_run, sum(t_ok)::BIGINT AS tasks_ok, sum(t_short)::BIGINT AS tasks_insufficient,
       sum(t_error)::BIGINT AS tasks_error,
       count(*) FILTER (WHERE ok) AS coins_ok,
       count(*) FILTER (WHERE NOT ok AND short) AS coins_insufficient,
       count(*) FILTER (WHERE NOT ok AND NOT short) AS coins_error,
       count(*) FILTER (WHERE failed) AS failed_ids
FROM c GROUP BY listing_run
