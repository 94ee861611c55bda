-- Stored series: the latest successful chart reply per coin and frequency, aligned on exact
-- epoch ms, kept when it has at least three points.
WITH ok AS (
  SELECT * FROM chart_replies WHERE status = 200 AND json_valid(body)
),
latest AS (
  SELECT coin_id, frequency, observed_at,
         json_transform(body, '{"prices": "DOUBLE[][]", "market_caps": "DOUBLE[][]",
                                "total_volumes": "DOUBLE[][]"}') AS j
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_id, frequency
                                     ORDER BY observed_at DESC) AS k FROM ok)
  WHERE k = 1
),
p AS (SELECT coin_id, frequency, unnest(j.prices) AS pt FROM latest),
c AS (SELECT coin_id, frequency, unnest(j.market_caps) AS pt FROM latest),
v AS (SELECT coin_id, frequency, unnest(j.total_volumes) AS pt FROM latest),
rows AS (
  SELECT p.coin_id, p.frequency, make_timestamp((p.pt[1] * 1000)::BIGINT) AS "timestamp",
         p.pt[2] AS price, c.pt[2] AS market_cap, v.pt[2] AS volume
  FROM p
  JOIN c ON p.coin_id = c.coin_id AND p.frequency = c.frequency AND p.pt[1] = c.pt[1]
  JOIN v ON p.coin_id = v.coin_id AND p.frequency = v.frequency AND p.pt[1] = v.pt[1]
)
SELECT * FROM rows
WHERE (coin_id, frequency) IN (SELECT coin_id, frequency FROM rows GROUP BY ALL HAVING count(*) >= 3)
