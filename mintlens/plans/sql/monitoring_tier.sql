-- Banded score (0-9) and monitoring tier per measures row.
SELECT mint, observed_at, s AS score,
       CASE WHEN s >= 7 THEN 1 WHEN s >= 4 THEN 2 ELSE 3 END AS tier
FROM (
  SELECT mint, observed_at,
         (CASE WHEN coalesce(liquidity_sol, 0) > 20 THEN 3 WHEN coalesce(liquidity_sol, 0) > 10 THEN 2
               WHEN coalesce(liquidity_sol, 0) > 5 THEN 1 ELSE 0 END
          + CASE WHEN coalesce(holder_count, 0) > 100 THEN 3 WHEN coalesce(holder_count, 0) > 50 THEN 2
                 WHEN coalesce(holder_count, 0) > 25 THEN 1 ELSE 0 END
          + CASE WHEN coalesce(volume_1h, 0) > 100 THEN 3 WHEN coalesce(volume_1h, 0) > 50 THEN 2
                 WHEN coalesce(volume_1h, 0) > 20 THEN 1 ELSE 0 END) AS s
  FROM token_metrics
)
