-- Side of every distinct id: train when the md5-derived unit number is below 0.8 (seed 1).
SELECT id,
  CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
       THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT id FROM {{current_listings}} AS c) AS ids
