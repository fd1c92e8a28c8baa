WITH ${names}
SELECT template_id, display_name FROM names
