-- Each message with a known author.
SELECT DISTINCT message_id, message_from AS user_id FROM group_dialogs WHERE message_from IS NOT NULL
