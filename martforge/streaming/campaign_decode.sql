-- Campaign messages decoded into eight typed columns; malformed values give NULLs.
WITH raw AS (
    SELECT try(decode(value)) AS v FROM campaign_messages
), ok AS (
    SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM raw
)
SELECT json_extract_string(j, '$.restaurant_id') AS restaurant_id,
       json_extract_string(j, '$.adv_campaign_id') AS adv_campaign_id,
       json_extract_string(j, '$.adv_campaign_content') AS adv_campaign_content,
       json_extract_string(j, '$.adv_campaign_owner') AS adv_campaign_owner,
       json_extract_string(j, '$.adv_campaign_owner_contact') AS adv_campaign_owner_contact,
       CASE WHEN json_type(j, '$.adv_campaign_datetime_start') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.adv_campaign_datetime_start') AS BIGINT) END AS adv_campaign_datetime_start,
       CASE WHEN json_type(j, '$.adv_campaign_datetime_end') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.adv_campaign_datetime_end') AS BIGINT) END AS adv_campaign_datetime_end,
       CASE WHEN json_type(j, '$.datetime_created') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.datetime_created') AS BIGINT) END AS datetime_created
FROM ok
