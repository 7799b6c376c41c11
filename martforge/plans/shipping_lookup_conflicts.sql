-- Countries with several base rates and agreement ids with several terms.
SELECT 'country' AS kind, shipping_country AS lookup_key, count(DISTINCT shipping_country_base_rate) AS variants
FROM shipping_log WHERE shipping_country IS NOT NULL
GROUP BY shipping_country HAVING count(DISTINCT shipping_country_base_rate) > 1
UNION ALL
SELECT 'agreement', CAST(CAST(ag[1] AS BIGINT) AS VARCHAR), count(DISTINCT (ag[2], ag[3]::DECIMAL(14,3), ag[4]::DECIMAL(14,3)))
FROM (SELECT string_split_regex(vendor_agreement_description, ':+') AS ag FROM shipping_log
      WHERE vendor_agreement_description IS NOT NULL)
WHERE ag[1] IS NOT NULL
GROUP BY CAST(ag[1] AS BIGINT) HAVING count(DISTINCT (ag[2], ag[3]::DECIMAL(14,3), ag[4]::DECIMAL(14,3))) > 1
