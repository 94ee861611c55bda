-- Raw early features of each daily series with its top-decile flag.
WITH pts AS (SELECT DISTINCT * FROM coin_history WHERE frequency = 'daily'),
seq AS (
  SELECT *,
         row_number() OVER w AS position,
         lag(price) OVER w AS prev_price,
         max(coalesce(price, 'NaN'::DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
         count(*) OVER (PARTITION BY coin_id, frequency) AS n
  FROM pts
  WINDOW w AS (PARTITION BY coin_id, frequency
               ORDER BY "timestamp", price ASC NULLS FIRST, market_cap ASC NULLS FIRST,
                        volume ASC NULLS FIRST, fetched_at)
),
r AS (
  SELECT *, coalesce(price, 'NaN'::DOUBLE) AS p,
         coalesce(market_cap, 'NaN'::DOUBLE) AS cap,
         coalesce(volume, 'NaN'::DOUBLE) AS vol,
         CASE WHEN position >= 2 THEN ln(price) - ln(prev_price) END AS lr,
         (price - prev_price) / prev_price AS sr,
         CASE WHEN peak = 0 THEN 'NaN'::DOUBLE
              ELSE (coalesce(price, 'NaN'::DOUBLE) - peak) / peak END AS dd,
         (price IS NULL OR isnan(price) OR price <= 0) AS nonpos,
         (position >= 2 AND price IS NOT NULL AND prev_price IS NOT NULL
          AND NOT isnan(price) AND NOT isnan(prev_price)
          AND CASE WHEN prev_price > 0 THEN price > prev_price
                   WHEN prev_price < 0 THEN price < prev_price
                   ELSE price > 0 END) AS up
  FROM seq
),
f AS (
  SELECT coin_id AS symbol,
         (arg_max(p, position) - max(CASE WHEN position = 1 THEN p END))
           / max(CASE WHEN position = 1 THEN p END) AS "return",
         CASE WHEN count(*) = 1 OR bool_or(nonpos) THEN 'NaN'::DOUBLE ELSE stddev_pop(lr) END AS volatility,
         CASE WHEN bool_or(isnan(dd)) THEN 'NaN'::DOUBLE ELSE min(dd) END AS max_drawdown
  FROM r WHERE n >= 3 GROUP BY coin_id
),
v AS (SELECT "return" AS x FROM f WHERE "return" IS NOT NULL),
o AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM v),
t AS (
  SELECT (SELECT x FROM o WHERE i = floor((c.n - 1) * (1 - 0.1::DOUBLE) + 0.5)) AS upper,
         (SELECT x FROM o WHERE i = floor((c.n - 1) * 0.1::DOUBLE + 0.5)) AS lower
  FROM (SELECT count(*) AS n FROM v) c
),
raw AS (
  SELECT coin_id AS symbol,
         (max(CASE WHEN position = 3 THEN p END) - max(CASE WHEN position = 1 THEN p END))
           / max(CASE WHEN position = 1 THEN p END) AS early_return,
         CASE WHEN bool_or(nonpos) THEN 'NaN'::DOUBLE ELSE stddev_pop(lr) END AS early_volatility,
         (max(CASE WHEN position = 3 THEN cap END) - max(CASE WHEN position = 1 THEN cap END))
           / max(CASE WHEN position = 1 THEN cap END) AS marketcap_growth,
         avg(vol) AS avg_volume,
         count(*) FILTER (WHERE position >= 2 AND sr > 0 AND NOT isnan(sr)) AS positive_days
  FROM r WHERE position <= 3 GROUP BY coin_id HAVING count(*) >= 3
)
SELECT raw.symbol, early_return, early_volatility, marketcap_growth, avg_volume, positive_days,
       coalesce((f."return" >= t.upper)::TINYINT, 0::TINYINT) AS top_10_performer
FROM raw JOIN f USING (symbol), t
