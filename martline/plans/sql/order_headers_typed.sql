WITH <<change_rows>>, <<orders>>
SELECT * FROM headers_typed
