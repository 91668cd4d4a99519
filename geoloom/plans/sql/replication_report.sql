WITH raw AS (
  SELECT _id AS hit_id, trim(_source.zjhm) AS person_id,
         TRY_CAST(_source.dqjd AS DOUBLE) AS lon, TRY_CAST(_source.dqwd AS DOUBLE) AS lat,
         TRY_CAST(_source.gxsj AS BIGINT) AS t
  FROM search_hits
  WHERE starts_with(_index, 'sighting')
), pts AS (
  SELECT DISTINCT ON (hit_id) hit_id, person_id, lon, lat, t
  FROM raw
  WHERE person_id IS NOT NULL AND person_id <> '' AND t IS NOT NULL
    AND lon BETWEEN 10.0 AND 10.4 AND lat BETWEEN 44.0 AND 44.3
)
, c AS (SELECT p.*, gx, gy FROM pts p,
  range(-1, 9) a(gx), range(-1, 8) b(gy)
  WHERE round(lon * 1000000) BETWEEN 10000000 + 50000 * gx - 5000 AND 10000000 + 50000 * (gx + 1) + 5000
    AND round(lat * 1000000) BETWEEN 44000000 + 50000 * gy - 5000 AND 44000000 + 50000 * (gy + 1) + 5000)
SELECT (SELECT count(*) FROM c), (SELECT count(*) FROM (SELECT DISTINCT person_id, t, lon, lat FROM pts)),
       (SELECT count(*) FROM c) / (SELECT count(*) FROM (SELECT DISTINCT person_id, t, lon, lat FROM pts))
