-- Distinct vendor agreements parsed from the agreement descriptions.
SELECT DISTINCT CAST(ag[1] AS BIGINT) AS agreementid, ag[2] AS agreement_number,
       CAST(ag[3] AS DECIMAL(14,3)) AS agreement_rate, CAST(ag[4] AS DECIMAL(14,3)) AS agreement_commission
FROM (SELECT string_split_regex(vendor_agreement_description, ':+') AS ag
      FROM shipping_log WHERE vendor_agreement_description IS NOT NULL)
