-- Seven cleaned features over the first three points of every series of three or more.
WITH pts AS (SELECT DISTINCT * FROM coin_history),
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
         CASE WHEN peak = 0 THEN 'NaN'::DOUBLE
              ELSE (coalesce(price, 'NaN'::DOUBLE) - peak) / peak END AS dd,
         (price IS NULL OR isnan(price) OR price <= 0) AS nonpos,
         (position >= 2 AND price IS NOT NULL AND prev_price IS NOT NULL
          AND NOT isnan(price) AND NOT isnan(prev_price)
          AND CASE WHEN prev_price > 0 THEN price > prev_price
                   WHEN prev_price < 0 THEN price < prev_price
                   ELSE price > 0 END) AS up
  FROM seq
)
SELECT coin_id, frequency,
       coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 3 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9))) THEN ((max(CASE WHEN position = 3 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9)) ELSE 0.0 END, 0.0) AS early_return,
       coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 3) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 3) END) ELSE 0.0 END, 0.0) AS early_volatility,
       coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 3) / (stddev_pop(lr) FILTER (WHERE position <= 3) + 1e-9) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 3) / (stddev_pop(lr) FILTER (WHERE position <= 3) + 1e-9) END) ELSE 0.0 END, 0.0) AS early_sharpe,
       coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 3 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9))) THEN ((max(CASE WHEN position = 3 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9)) ELSE 0.0 END, 0.0) AS early_marketcap_growth,
       coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 3 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9))) THEN ((max(CASE WHEN position = 3 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9)) ELSE 0.0 END, 0.0) AS early_volume_growth,
       coalesce(CASE WHEN isfinite((avg(vol) FILTER (WHERE position <= 3))) THEN (avg(vol) FILTER (WHERE position <= 3)) ELSE 0.0 END, 0.0) AS early_avg_volume,
       count(*) FILTER (WHERE position <= 3 AND up) AS early_positive_days
FROM r WHERE n >= 3 GROUP BY coin_id, frequency
