WITH <<change_rows>>, <<orders>>
SELECT * FROM pairs
