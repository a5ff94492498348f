WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>
SELECT * FROM wide
