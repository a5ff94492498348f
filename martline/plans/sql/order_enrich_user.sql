WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>
SELECT id, user_id, create_time, user_gender, user_age FROM enriched_headers
