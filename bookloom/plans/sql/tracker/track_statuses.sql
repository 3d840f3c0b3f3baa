SELECT entity_type, entity_id, status, last_message_id FROM statuses
