-- First two levels of every distinct category code.
SELECT category_code, string_split(category_code, '.')[1] AS category, string_split(category_code, '.')[2] AS sub_category
FROM (SELECT DISTINCT category_code FROM shop_events) c
