-- Screen checks passed per measures row; admitted at three or more.
SELECT mint, observed_at, c AS checks_passed, c >= 3 AS admitted
FROM (
  SELECT mint, observed_at,
         ((coalesce(liquidity_sol, 0) >= 3)::INTEGER + (coalesce(holder_count, 0) >= 20)::INTEGER
          + (coalesce(volume_1h, 0) > 10)::INTEGER + (coalesce(tx_count, 0) >= 50)::INTEGER
          + (coalesce(liquidity_change, 0) > -50)::INTEGER) AS c
  FROM token_metrics
)
