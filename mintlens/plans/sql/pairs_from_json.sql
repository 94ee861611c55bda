-- One row per element of data.newPairs in successful REST and GraphQL captures.
WITH r AS (
  SELECT capture_id, priority, json_extract(body, '$.data.newPairs') AS arr
  FROM pair_captures
  WHERE status = 200 AND priority IN (1, 2) AND json_valid(body)
),
e AS (
  SELECT capture_id, priority, unnest(generate_series(0, json_array_length(arr)::BIGINT - 1)) AS i, arr
  FROM r WHERE json_type(arr) = 'ARRAY'
)
SELECT capture_id, priority, i::INTEGER AS position,
       json_extract_string(arr, '$[' || i || '].pairName') AS pair_name,
       json_extract_string(arr, '$[' || i || '].price') AS price,
       json_extract_string(arr, '$[' || i || '].priceChange') AS price_change,
       json_extract_string(arr, '$[' || i || '].liquidity') AS liquidity,
       json_extract_string(arr, '$[' || i || '].volume') AS volume,
       json_extract_string(arr, '$[' || i || '].chain') AS chain,
       json_extract_string(arr, '$[' || i || '].address') AS address
FROM e
