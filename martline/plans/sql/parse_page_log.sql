WITH <<page_logs>>
SELECT value, mid, uid, ar, ch, vc, has_page, page_id, last_page_id, item, item_type, during_time, ts, dt, hr
FROM page_logs
