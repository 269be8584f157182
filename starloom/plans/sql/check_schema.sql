SELECT 'x' AS object_name, 'x' AS column_name, 'x' AS problem WHERE false
