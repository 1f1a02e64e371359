SELECT user_id, user_id AS contact_id FROM listeners
UNION
SELECT user_id, contact_id FROM user_contacts SEMI JOIN listeners USING (user_id)
