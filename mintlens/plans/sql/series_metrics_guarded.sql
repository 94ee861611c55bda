-- Series metrics, leaving out series of fewer than two points or a first price of zero.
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
  SELECT coin_id, frequency, count(*) AS n, max(CASE WHEN position = 1 THEN p END) AS p1,
         (arg_max(p, position) - max(CASE WHEN position = 1 THEN p END))
           / max(CASE WHEN position = 1 THEN p END) AS "return",
         CASE WHEN count(*) = 1 OR bool_or(nonpos) THEN 'NaN'::DOUBLE ELSE stddev_pop(lr) END AS volatility,
         CASE WHEN bool_or(isnan(dd)) THEN 'NaN'::DOUBLE ELSE min(dd) END AS max_drawdown
  FROM r GROUP BY coin_id, frequency
)
SELECT coin_id, frequency, "return", volatility, max_drawdown FROM m
WHERE n >= 2 AND NOT coalesce(p1 = 0, false)
