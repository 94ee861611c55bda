-- Independent top and bottom decile flags of each daily series.
WITH pts AS (SELECT DISTINCT * FROM coin_history),
seq AS (
  SELECT *,
         row_number() OVER w AS position,
         lag(price) OVER w AS prev_price,
         max(coalesce(price, 'NaN'::DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM pts
  WINDOW w AS (PARTITION BY coin_id, frequency
               ORDER BY "timestamp", price ASC NULLS FIRST, market_cap ASC NULLS FIRST,
                        volume ASC NULLS FIRST, fetched_at)
),
r AS (
  SELECT *, coalesce(price, 'NaN'::DOUBLE) AS p,
         CASE WHEN position >= 2 THEN ln(price) - ln(prev_price) END AS lr,
         CASE WHEN peak = 0 THEN 'NaN'::DOUBLE
              ELSE (coalesce(price, 'NaN'::DOUBLE) - peak) / peak END AS dd,
         (price IS NULL OR isnan(price) OR price <= 0) AS nonpos
  FROM seq
),
m AS (
  SELECT coin_id, frequency, count(*) AS n,
         (arg_max(p, position) - max(CASE WHEN position = 1 THEN p END))
           / max(CASE WHEN position = 1 THEN p END) AS "return",
         CASE WHEN count(*) = 1 OR bool_or(nonpos) THEN 'NaN'::DOUBLE ELSE stddev_pop(lr) END AS volatility,
         CASE WHEN bool_or(isnan(dd)) THEN 'NaN'::DOUBLE ELSE min(dd) END AS max_drawdown
  FROM r GROUP BY coin_id, frequency
),
d AS (SELECT coin_id AS symbol, "return" FROM m WHERE frequency = 'daily' AND n >= 3),
v AS (SELECT "return" AS r FROM d WHERE "return" IS NOT NULL),
o AS (SELECT r, row_number() OVER (ORDER BY r) - 1 AS i FROM v),
t AS (
  SELECT (SELECT r FROM o WHERE i = floor((c.n - 1) * (1 - 0.1::DOUBLE) + 0.5)) AS upper,
         (SELECT r FROM o WHERE i = floor((c.n - 1) * 0.1::DOUBLE + 0.5)) AS lower,
         c.n AS n
  FROM (SELECT count(*) AS n FROM v) c
)
SELECT d.symbol, d."return",
       coalesce((d."return" >= t.upper)::TINYINT, 0::TINYINT) AS top_10_performer,
       coalesce((d."return" <= t.lower)::TINYINT, 0::TINYINT) AS bottom_10_performer
FROM d, t
