-- Latest ten distinct transactions mentioning the pool program.
SELECT row_number() OVER (ORDER BY slot DESC, signature)::INTEGER AS rank, signature, slot
FROM (SELECT DISTINCT signature, slot FROM chain_txs
      WHERE list_contains(account_keys, '675kPX9MHTjS2zt1qfr1NYHuzeLXfQM9H24wFSUt1Mp8'))
ORDER BY slot DESC, signature
LIMIT 10
