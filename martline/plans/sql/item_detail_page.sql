WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>
SELECT r.rank, m.detail_id,
       array_to_string(list_transform(
         regexp_extract_all(m.sku_name, '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+|[^\p{L}\p{N}]+'),
         lambda p: CASE WHEN list_contains(kw.q, lower(p)) THEN '<em>' || p || '</em>' ELSE p END), '') AS sku_name,
       m.create_time, m.order_price, m.province_name, m.sku_num, m.total_amount, m.user_age,
       CASE m.user_gender WHEN 'M' THEN '男' WHEN 'F' THEN '女' END AS user_gender,
       (SELECT count(*) FROM matches) AS total
FROM matches m JOIN ranked r USING (detail_id), kw
WHERE r.rank > (<<page_no>> - 1) * <<page_size>> AND r.rank <= <<page_no>> * <<page_size>>
