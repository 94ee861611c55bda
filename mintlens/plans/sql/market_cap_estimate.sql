-- Market cap per read: curve price times total supply.
SELECT mint, observed_at,
       CASE WHEN virtual_token_reserves = 0 THEN 0.0
            ELSE virtual_sol_reserves / virtual_token_reserves END * total_supply AS market_cap_sol
FROM curve_states
