-- Every row numbered in time order, ties by the other columns with nulls last.
SELECT row_number() OVER (ORDER BY strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'), user_session NULLS LAST,
         event_type NULLS LAST, product_id NULLS LAST, user_id NULLS LAST, price NULLS LAST, brand NULLS LAST,
         category_code NULLS LAST, category_id NULLS LAST) AS position,
       event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events
