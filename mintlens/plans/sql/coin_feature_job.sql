-- Per-coin daily metrics, cleaned early and horizon features, and the performer label.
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
         CASE WHEN bool_or(isnan(dd)) THEN 'NaN'::DOUBLE ELSE min(dd) END AS max_drawdown,
         coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 3 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9))) THEN ((max(CASE WHEN position = 3 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9)) ELSE 0.0 END, 0.0) AS early_return,
         coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 3) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 3) END) ELSE 0.0 END, 0.0) AS early_volatility,
         coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 3) / (stddev_pop(lr) FILTER (WHERE position <= 3) + 1e-9) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 3) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 3) / (stddev_pop(lr) FILTER (WHERE position <= 3) + 1e-9) END) ELSE 0.0 END, 0.0) AS early_sharpe,
         coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 3 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9))) THEN ((max(CASE WHEN position = 3 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9)) ELSE 0.0 END, 0.0) AS early_marketcap_growth,
         coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 3 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9))) THEN ((max(CASE WHEN position = 3 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9)) ELSE 0.0 END, 0.0) AS early_volume_growth,
         coalesce(CASE WHEN isfinite((avg(vol) FILTER (WHERE position <= 3))) THEN (avg(vol) FILTER (WHERE position <= 3)) ELSE 0.0 END, 0.0) AS early_avg_volume,
         count(*) FILTER (WHERE position <= 3 AND up) AS early_positive_days,
         CASE WHEN max(n) >= 30 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 30 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9))) THEN ((max(CASE WHEN position = 30 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9)) ELSE 0.0 END, 0.0) END AS return_30d,
         CASE WHEN max(n) >= 30 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 30) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 30) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 30) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 30) END) ELSE 0.0 END, 0.0) END AS volatility_30d,
         CASE WHEN max(n) >= 30 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 30) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 30) / (stddev_pop(lr) FILTER (WHERE position <= 30) + 1e-9) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 30) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 30) / (stddev_pop(lr) FILTER (WHERE position <= 30) + 1e-9) END) ELSE 0.0 END, 0.0) END AS sharpe_30d,
         CASE WHEN max(n) >= 30 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 30) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 30) END)) THEN (CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 30) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 30) END) ELSE 0.0 END, 0.0) END AS max_drawdown_30d,
         CASE WHEN max(n) >= 30 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 30 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9))) THEN ((max(CASE WHEN position = 30 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9)) ELSE 0.0 END, 0.0) END AS volume_growth_30d,
         CASE WHEN max(n) >= 30 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 30 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9))) THEN ((max(CASE WHEN position = 30 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9)) ELSE 0.0 END, 0.0) END AS marketcap_growth_30d,
         CASE WHEN max(n) >= 90 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 90 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9))) THEN ((max(CASE WHEN position = 90 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9)) ELSE 0.0 END, 0.0) END AS return_90d,
         CASE WHEN max(n) >= 90 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 90) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 90) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 90) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 90) END) ELSE 0.0 END, 0.0) END AS volatility_90d,
         CASE WHEN max(n) >= 90 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 90) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 90) / (stddev_pop(lr) FILTER (WHERE position <= 90) + 1e-9) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 90) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 90) / (stddev_pop(lr) FILTER (WHERE position <= 90) + 1e-9) END) ELSE 0.0 END, 0.0) END AS sharpe_90d,
         CASE WHEN max(n) >= 90 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 90) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 90) END)) THEN (CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 90) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 90) END) ELSE 0.0 END, 0.0) END AS max_drawdown_90d,
         CASE WHEN max(n) >= 90 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 90 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9))) THEN ((max(CASE WHEN position = 90 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9)) ELSE 0.0 END, 0.0) END AS volume_growth_90d,
         CASE WHEN max(n) >= 90 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 90 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9))) THEN ((max(CASE WHEN position = 90 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9)) ELSE 0.0 END, 0.0) END AS marketcap_growth_90d,
         CASE WHEN max(n) >= 180 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 180 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9))) THEN ((max(CASE WHEN position = 180 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9)) ELSE 0.0 END, 0.0) END AS return_180d,
         CASE WHEN max(n) >= 180 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 180) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 180) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 180) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 180) END) ELSE 0.0 END, 0.0) END AS volatility_180d,
         CASE WHEN max(n) >= 180 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 180) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 180) / (stddev_pop(lr) FILTER (WHERE position <= 180) + 1e-9) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 180) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 180) / (stddev_pop(lr) FILTER (WHERE position <= 180) + 1e-9) END) ELSE 0.0 END, 0.0) END AS sharpe_180d,
         CASE WHEN max(n) >= 180 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 180) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 180) END)) THEN (CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 180) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 180) END) ELSE 0.0 END, 0.0) END AS max_drawdown_180d,
         CASE WHEN max(n) >= 180 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 180 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9))) THEN ((max(CASE WHEN position = 180 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9)) ELSE 0.0 END, 0.0) END AS volume_growth_180d,
         CASE WHEN max(n) >= 180 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 180 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9))) THEN ((max(CASE WHEN position = 180 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9)) ELSE 0.0 END, 0.0) END AS marketcap_growth_180d,
         CASE WHEN max(n) >= 365 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 365 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9))) THEN ((max(CASE WHEN position = 365 THEN p END) - max(CASE WHEN position = 1 THEN p END)) / (max(CASE WHEN position = 1 THEN p END) + 1e-9)) ELSE 0.0 END, 0.0) END AS return_365d,
         CASE WHEN max(n) >= 365 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 365) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 365) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 365) THEN 0.0 ELSE stddev_pop(lr) FILTER (WHERE position <= 365) END) ELSE 0.0 END, 0.0) END AS volatility_365d,
         CASE WHEN max(n) >= 365 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 365) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 365) / (stddev_pop(lr) FILTER (WHERE position <= 365) + 1e-9) END)) THEN (CASE WHEN bool_or(nonpos) FILTER (WHERE position <= 365) THEN 0.0 ELSE avg(lr) FILTER (WHERE position <= 365) / (stddev_pop(lr) FILTER (WHERE position <= 365) + 1e-9) END) ELSE 0.0 END, 0.0) END AS sharpe_365d,
         CASE WHEN max(n) >= 365 THEN coalesce(CASE WHEN isfinite((CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 365) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 365) END)) THEN (CASE WHEN bool_or(isnan(dd)) FILTER (WHERE position <= 365) THEN 'NaN'::DOUBLE ELSE min(dd) FILTER (WHERE position <= 365) END) ELSE 0.0 END, 0.0) END AS max_drawdown_365d,
         CASE WHEN max(n) >= 365 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 365 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9))) THEN ((max(CASE WHEN position = 365 THEN vol END) - max(CASE WHEN position = 1 THEN vol END)) / (max(CASE WHEN position = 1 THEN vol END) + 1e-9)) ELSE 0.0 END, 0.0) END AS volume_growth_365d,
         CASE WHEN max(n) >= 365 THEN coalesce(CASE WHEN isfinite(((max(CASE WHEN position = 365 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9))) THEN ((max(CASE WHEN position = 365 THEN cap END) - max(CASE WHEN position = 1 THEN cap END)) / (max(CASE WHEN position = 1 THEN cap END) + 1e-9)) ELSE 0.0 END, 0.0) END AS marketcap_growth_365d
  FROM r WHERE n >= 3 GROUP BY coin_id
),
v AS (SELECT "return" AS x FROM f WHERE "return" IS NOT NULL),
o AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM v),
t AS (
  SELECT (SELECT x FROM o WHERE i = floor((c.n - 1) * (1 - 0.1::DOUBLE) + 0.5)) AS upper,
         (SELECT x FROM o WHERE i = floor((c.n - 1) * 0.1::DOUBLE + 0.5)) AS lower
  FROM (SELECT count(*) AS n FROM v) c
)
SELECT f.symbol, f."return", f.volatility, f.max_drawdown, f.early_return, f.early_volatility, f.early_sharpe, f.early_marketcap_growth, f.early_volume_growth, f.early_avg_volume, f.early_positive_days, f.return_30d, f.volatility_30d, f.sharpe_30d, f.max_drawdown_30d, f.volume_growth_30d, f.marketcap_growth_30d, f.return_90d, f.volatility_90d, f.sharpe_90d, f.max_drawdown_90d, f.volume_growth_90d, f.marketcap_growth_90d, f.return_180d, f.volatility_180d, f.sharpe_180d, f.max_drawdown_180d, f.volume_growth_180d, f.marketcap_growth_180d, f.return_365d, f.volatility_365d, f.sharpe_365d, f.max_drawdown_365d, f.volume_growth_365d, f.marketcap_growth_365d,
       CASE WHEN f."return" >= t.upper THEN 'top_performer'
            WHEN f."return" <= t.lower THEN 'worst_performer'
            ELSE 'average' END AS label
FROM f, t
