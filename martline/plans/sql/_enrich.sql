-- Headers with the buyer and province as of the header's create time.
hdr_at AS (SELECT id, user_id, province_id, create_time, epoch_ms(create_time) AS t FROM headers),
user_at AS (
  SELECT h.id,
    arg_max(coalesce(json_extract_string(c.elem, 'gender'), ''), c.seq) FILTER (WHERE json_type(c.elem, 'gender') IS NOT NULL) AS gender,
    arg_max(coalesce(json_extract_string(c.elem, 'birthday'), ''), c.seq) FILTER (WHERE json_type(c.elem, 'birthday') IS NOT NULL) AS birthday
  FROM hdr_at h JOIN dim_changes c ON c."table" = 'user_info' AND c.id = h.user_id AND c.es <= h.t
  GROUP BY h.id
),
province_at AS (
  SELECT h.id, count(*) AS n,
    arg_max(coalesce(json_extract_string(c.elem, 'name'), ''), c.seq) FILTER (WHERE json_type(c.elem, 'name') IS NOT NULL) AS name,
    arg_max(coalesce(json_extract_string(c.elem, 'area_code'), ''), c.seq) FILTER (WHERE json_type(c.elem, 'area_code') IS NOT NULL) AS area_code,
    arg_max(coalesce(json_extract_string(c.elem, 'iso_3166_2'), ''), c.seq) FILTER (WHERE json_type(c.elem, 'iso_3166_2') IS NOT NULL) AS iso_3166_2,
    arg_max(coalesce(json_extract_string(c.elem, 'iso_code'), ''), c.seq) FILTER (WHERE json_type(c.elem, 'iso_code') IS NOT NULL) AS iso_code
  FROM hdr_at h JOIN dim_changes c ON c."table" = 'base_province' AND c.id = h.province_id AND c.es <= h.t
  GROUP BY h.id
),
enriched AS (
  SELECT h.id, h.user_id, h.province_id, h.create_time,
         nullif(CASE WHEN ua.gender IS NOT NULL THEN ua.gender ELSE u.gender END, '') AS user_gender,
         CASE WHEN ua.birthday IS NOT NULL THEN CAST(try_strptime(nullif(ua.birthday, ''), '%Y-%m-%d') AS DATE)
              ELSE u.birthday END AS birthday,
         nullif(CASE WHEN pa.name IS NOT NULL THEN pa.name ELSE p.name END, '') AS province_name,
         nullif(CASE WHEN pa.area_code IS NOT NULL THEN pa.area_code ELSE p.area_code END, '') AS province_area_code,
         nullif(CASE WHEN pa.iso_3166_2 IS NOT NULL THEN pa.iso_3166_2 ELSE p.iso_3166_2 END, '') AS province_3166_2_code,
         nullif(CASE WHEN pa.iso_code IS NOT NULL THEN pa.iso_code ELSE p.iso_code END, '') AS province_iso_code
  FROM hdr_at h
  LEFT JOIN user_at ua ON ua.id = h.id LEFT JOIN user_info u ON u.id = h.user_id
  LEFT JOIN province_at pa ON pa.id = h.id LEFT JOIN base_province p ON p.id = h.province_id
),
enriched_headers AS (
  SELECT *, CAST(year(create_time) - year(birthday)
                 - CASE WHEN month(create_time) * 100 + day(create_time) < month(birthday) * 100 + day(birthday)
                        THEN 1 ELSE 0 END AS INTEGER) AS user_age
  FROM enriched
),
wide AS (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num, l.sku_name, l.create_time,
         l.split_total_amount, l.split_activity_amount, l.split_coupon_amount, h.province_id, h.order_status,
         h.user_id, h.total_amount, h.activity_reduce_amount, h.coupon_reduce_amount, h.original_total_amount,
         h.feight_fee, h.feight_fee_reduce, h.expire_time, h.refundable_time, h.operate_time,
         CAST(h.create_time AS DATE) AS create_date, strftime(h.create_time, '%H') AS create_hour,
         e.province_name, e.province_area_code, e.province_3166_2_code, e.province_iso_code, e.user_age, e.user_gender
  FROM headers h JOIN lines l ON l.order_id = h.id AND abs(epoch(l.create_time) - epoch(h.create_time)) <= 600
  JOIN enriched_headers e ON e.id = h.id
)
