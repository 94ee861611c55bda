-- Ranked coin listing of every run with each entry's fields, as stored.
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY listing_run, page ORDER BY observed_at) AS copy
  FROM listing_pages
),
pages AS (
  SELECT listing_run, page, status, observed_at,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_transform(body, '[{"id": "VARCHAR", "symbol": "VARCHAR", "name": "VARCHAR",
                                          "market_cap_rank": "BIGINT"}]') END AS entries
  FROM copies WHERE copy = 1
),
ended AS (
  SELECT *,
         first(observed_at ORDER BY page) OVER (PARTITION BY listing_run) AS fetched_at,
         max(CASE WHEN entries IS NOT NULL AND len(entries) = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY listing_run ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS stop
  FROM pages
),
kept AS (
  SELECT listing_run, page, fetched_at, unnest(generate_series(1, len(entries))) AS i, entries
  FROM ended WHERE status = 200 AND stop = 0 AND entries IS NOT NULL AND len(entries) > 0
),
listing AS (
  SELECT listing_run,
         (row_number() OVER (PARTITION BY listing_run ORDER BY page, i) - 1)::BIGINT AS fetch_rank,
         entries[i].id AS id, entries[i].symbol AS symbol, entries[i].name AS name,
         entries[i].market_cap_rank AS market_cap_rank, fetched_at
  FROM kept
)
SELECT listing_run, fetch_rank, id, symbol, name, market_cap_rank, fetched_at FROM listing
