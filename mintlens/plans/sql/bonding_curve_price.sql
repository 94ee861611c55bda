-- Curve price per read: SOL reserves over token reserves, 0 when completed.
SELECT mint, observed_at,
       CASE WHEN virtual_token_reserves = 0 THEN 0.0
            ELSE virtual_sol_reserves / virtual_token_reserves END AS price_sol
FROM curve_states
