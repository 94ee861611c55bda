-- Price, cap and volume points of each successful chart reply joined on exact epoch ms.
WITH r AS (
  SELECT coin_id, frequency, observed_at,
         json_transform(body, '{"prices": "DOUBLE[][]", "market_caps": "DOUBLE[][]",
                                "total_volumes": "DOUBLE[][]"}') AS j
  FROM chart_replies
  WHERE status = 200 AND json_valid(body)
),
p AS (SELECT coin_id, frequency, observed_at, unnest(j.prices) AS pt FROM r),
c AS (SELECT coin_id, frequency, observed_at, unnest(j.market_caps) AS pt FROM r),
v AS (SELECT coin_id, frequency, observed_at, unnest(j.total_volumes) AS pt FROM r)
SELECT p.coin_id, p.frequency, p.observed_at,
       make_timestamp((p.pt[1] * 1000)::BIGINT) AS "timestamp",
       p.pt[2] AS price, c.pt[2] AS market_cap, v.pt[2] AS volume
FROM p
JOIN c ON p.coin_id = c.coin_id AND p.frequency = c.frequency
      AND p.observed_at = c.observed_at AND p.pt[1] = c.pt[1]
JOIN v ON p.coin_id = v.coin_id AND p.frequency = v.frequency
      AND p.observed_at = v.observed_at AND p.pt[1] = v.pt[1]
