WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>
SELECT detail_id, sku_name FROM matches
