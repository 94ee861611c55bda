-- Running peak and relative fall from it at every point of each series.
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
)
SELECT coin_id, frequency, position::INTEGER AS position, "timestamp", price, peak,
       CASE WHEN peak = 0 THEN 'NaN'::DOUBLE
            ELSE (coalesce(price, 'NaN'::DOUBLE) - peak) / peak END AS drawdown
FROM seq
