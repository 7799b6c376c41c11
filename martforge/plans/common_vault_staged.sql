-- Staged group log rows, hubs' natural keys and the user-group pairs of the vault.
WITH staged AS (
    SELECT group_id, user_id, user_id_from, event, event_dttm FROM group_log
    WHERE event IS NULL OR length(event) <= 10
), hub_groups AS (
    SELECT g.group_id, (SELECT min(event_dttm) FROM group_log l WHERE l.group_id = g.group_id) AS registration_dt
    FROM (SELECT group_id FROM group_log UNION SELECT message_group FROM group_dialogs) g
    WHERE g.group_id IS NOT NULL
), hub_users AS (
    SELECT DISTINCT user_id FROM (
        SELECT user_id FROM group_log UNION ALL SELECT user_id_from FROM group_log
        UNION ALL SELECT message_from FROM group_dialogs UNION ALL SELECT message_to FROM group_dialogs)
    WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT s.group_id, s.user_id FROM staged s
    WHERE s.group_id IN (SELECT group_id FROM hub_groups) AND s.user_id IN (SELECT user_id FROM hub_users)
), satellite AS (
    SELECT DISTINCT s.group_id, s.user_id, s.user_id_from, s.event, s.event_dttm AS event_dt
    FROM staged s JOIN links l ON l.group_id = s.group_id AND l.user_id = s.user_id
), added AS (
    SELECT group_id, count(DISTINCT user_id) AS cnt_added_users FROM satellite
    WHERE lower(trim(event)) = 'add' AND user_id IS NOT NULL GROUP BY group_id
), posters AS (
    SELECT message_group AS group_id, count(DISTINCT message_from) AS cnt_users_in_group_with_messages
    FROM group_dialogs WHERE message_group IS NOT NULL GROUP BY message_group
)
