WITH refs AS (SELECT DISTINCT record AS value FROM activity),
recs AS (SELECT 'order' AS entity, id, code FROM trade_orders UNION ALL SELECT 'production', id, code FROM production_orders),
ents AS (SELECT DISTINCT entity FROM recs),
exact AS (SELECT r.value, e.entity, list(DISTINCT x.id ORDER BY x.id) AS ids
          FROM refs r CROSS JOIN ents e JOIN recs x ON x.entity = e.entity
           AND (lower(x.code) = lower(r.value) OR CAST(x.id AS VARCHAR) = r.value)
          GROUP BY 1, 2),
part AS (SELECT r.value, e.entity, list(DISTINCT x.id ORDER BY x.id) AS ids
         FROM refs r CROSS JOIN ents e JOIN recs x ON x.entity = e.entity
          AND (starts_with(CAST(x.id AS VARCHAR), r.value) OR contains(lower(x.code), lower(r.value)))
         WHERE r.value <> ''
         GROUP BY 1, 2),
j AS (SELECT r.value, e.entity, coalesce(exact.ids, []) AS ex, coalesce(part.ids, []) AS pa
      FROM refs r CROSS JOIN ents e
      LEFT JOIN exact ON exact.value = r.value AND exact.entity = e.entity
      LEFT JOIN part ON part.value = r.value AND part.entity = e.entity)
SELECT value, entity,
       CASE WHEN value = '' THEN 'no_match' WHEN len(ex) = 1 THEN 'matched' WHEN len(ex) >= 2 THEN 'ambiguous'
            WHEN len(pa) = 1 THEN 'matched' WHEN len(pa) = 0 THEN 'no_match' ELSE 'ambiguous' END AS status,
       CASE WHEN value = '' THEN NULL WHEN len(ex) = 1 THEN ex[1] WHEN len(ex) = 0 AND len(pa) = 1 THEN pa[1] END AS matched_id,
       CASE WHEN value = '' THEN [] WHEN len(ex) >= 2 THEN ex WHEN len(ex) = 0 AND len(pa) >= 2 THEN pa
            ELSE CAST([] AS BIGINT[]) END AS candidates
FROM j WHERE value IS NOT NULL
