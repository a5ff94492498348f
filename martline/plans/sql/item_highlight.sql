WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>
SELECT m.detail_id,
       array_to_string(list_transform(
         regexp_extract_all(m.sku_name, '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+|[^\p{L}\p{N}]+'),
         lambda p: CASE WHEN list_contains(kw.q, lower(p)) THEN '<em>' || p || '</em>' ELSE p END), '') AS highlighted
FROM matches m, kw
