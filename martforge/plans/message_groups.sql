-- Each group message with its group.
SELECT DISTINCT message_id, message_group AS group_id FROM group_dialogs WHERE message_group IS NOT NULL
