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
SELECT DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS day, count(*) FROM pts GROUP BY 1
