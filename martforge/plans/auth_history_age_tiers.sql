-- include: common_vault_staged
, tiered AS (
    SELECT CAST(event_dt AS DATE) AS d,
           year(DATE '2022-07-15') - year(CAST(event_dt AS DATE)) AS years,
           (year(DATE '2022-07-15') - year(CAST(event_dt AS DATE))) * 12
               + month(DATE '2022-07-15') - month(CAST(event_dt AS DATE)) AS months
    FROM satellite
)
SELECT CASE WHEN d IS NULL THEN 'none' WHEN years >= 2 THEN 'year' WHEN months >= 3 THEN 'month' ELSE 'day' END AS tier,
       CAST(CASE WHEN years >= 2 THEN date_trunc('year', d) WHEN months >= 3 THEN date_trunc('month', d)
                 ELSE d END AS DATE) AS partition_start,
       count(*) AS rows
FROM tiered GROUP BY ALL
