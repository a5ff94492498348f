WITH <<change_rows>>
SELECT 'DWD_' || upper("table") || '_' || upper(substr("type", 1, 1)) AS topic, "partition", "offset", position, pk,
       map_from_entries(list_filter(
         list_transform(json_keys(elem), lambda k: {'k': k, 'v': json_extract_string(elem, k)}),
         lambda e: e.v IS NOT NULL)) AS "row"
FROM change_rows WHERE "table" IN ('order_info', 'order_detail', 'payment_info')
