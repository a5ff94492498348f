WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>
SELECT d.detail_id, d.sku_name FROM day_rows d, kw WHERE len(kw.q) > 0 AND list_has_any(d.tokens, kw.q)
