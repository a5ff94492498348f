-- Dimension changes with their change order, and the current user and province rows.
dim_changes AS (
  SELECT "table", pk AS id, "type", es, elem,
         struct_pack(es := es, p := "partition", o := "offset", q := position) AS seq
  FROM change_rows WHERE "table" IN ('user_info', 'base_province')
),
user_latest AS (
  SELECT id,
    arg_max(coalesce(json_extract_string(elem, 'login_name'), ''), seq) FILTER (WHERE json_type(elem, 'login_name') IS NOT NULL) AS login_name,
    arg_max(coalesce(json_extract_string(elem, 'nick_name'), ''), seq) FILTER (WHERE json_type(elem, 'nick_name') IS NOT NULL) AS nick_name,
    arg_max(coalesce(json_extract_string(elem, 'name'), ''), seq) FILTER (WHERE json_type(elem, 'name') IS NOT NULL) AS name,
    arg_max(coalesce(json_extract_string(elem, 'phone_num'), ''), seq) FILTER (WHERE json_type(elem, 'phone_num') IS NOT NULL) AS phone_num,
    arg_max(coalesce(json_extract_string(elem, 'email'), ''), seq) FILTER (WHERE json_type(elem, 'email') IS NOT NULL) AS email,
    arg_max(coalesce(json_extract_string(elem, 'user_level'), ''), seq) FILTER (WHERE json_type(elem, 'user_level') IS NOT NULL) AS user_level,
    arg_max(coalesce(json_extract_string(elem, 'gender'), ''), seq) FILTER (WHERE json_type(elem, 'gender') IS NOT NULL) AS gender,
    arg_max(coalesce(json_extract_string(elem, 'birthday'), ''), seq) FILTER (WHERE json_type(elem, 'birthday') IS NOT NULL) AS birthday,
    arg_max(coalesce(json_extract_string(elem, 'create_time'), ''), seq) FILTER (WHERE json_type(elem, 'create_time') IS NOT NULL) AS create_time,
    arg_max(coalesce(json_extract_string(elem, 'operate_time'), ''), seq) FILTER (WHERE json_type(elem, 'operate_time') IS NOT NULL) AS operate_time
  FROM dim_changes WHERE "table" = 'user_info' GROUP BY id
),
users_current AS (
  SELECT coalesce(s.id, l.id) AS id,
         nullif(coalesce(l.login_name, s.login_name), '') AS login_name,
         nullif(coalesce(l.nick_name, s.nick_name), '') AS nick_name,
         nullif(coalesce(l.name, s.name), '') AS name,
         nullif(coalesce(l.phone_num, s.phone_num), '') AS phone_num,
         nullif(coalesce(l.email, s.email), '') AS email,
         nullif(coalesce(l.user_level, s.user_level), '') AS user_level,
         nullif(coalesce(l.gender, s.gender), '') AS gender,
         CASE WHEN l.birthday IS NOT NULL THEN CAST(try_strptime(l.birthday, '%Y-%m-%d') AS DATE) ELSE s.birthday END AS birthday,
         CASE WHEN l.create_time IS NOT NULL THEN TRY_CAST(nullif(l.create_time, '') AS TIMESTAMP)
              ELSE CAST(s.create_time AS TIMESTAMP) END AS create_time,
         CASE WHEN l.operate_time IS NOT NULL THEN TRY_CAST(nullif(l.operate_time, '') AS TIMESTAMP)
              ELSE CAST(s.operate_time AS TIMESTAMP) END AS operate_time
  FROM user_info s FULL OUTER JOIN user_latest l ON l.id = s.id
),
province_latest AS (
  SELECT id,
    arg_max(coalesce(json_extract_string(elem, 'name'), ''), seq) FILTER (WHERE json_type(elem, 'name') IS NOT NULL) AS name,
    arg_max(coalesce(json_extract_string(elem, 'region_id'), ''), seq) FILTER (WHERE json_type(elem, 'region_id') IS NOT NULL) AS region_id,
    arg_max(coalesce(json_extract_string(elem, 'area_code'), ''), seq) FILTER (WHERE json_type(elem, 'area_code') IS NOT NULL) AS area_code,
    arg_max(coalesce(json_extract_string(elem, 'iso_code'), ''), seq) FILTER (WHERE json_type(elem, 'iso_code') IS NOT NULL) AS iso_code,
    arg_max(coalesce(json_extract_string(elem, 'iso_3166_2'), ''), seq) FILTER (WHERE json_type(elem, 'iso_3166_2') IS NOT NULL) AS iso_3166_2
  FROM dim_changes WHERE "table" = 'base_province' GROUP BY id
),
provinces_current AS (
  SELECT coalesce(s.id, l.id) AS id,
         nullif(coalesce(l.name, s.name), '') AS name,
         nullif(coalesce(l.region_id, s.region_id), '') AS region_id,
         nullif(coalesce(l.area_code, s.area_code), '') AS area_code,
         nullif(coalesce(l.iso_code, s.iso_code), '') AS iso_code,
         nullif(coalesce(l.iso_3166_2, s.iso_3166_2), '') AS iso_3166_2
  FROM base_province s FULL OUTER JOIN province_latest l ON l.id = s.id
)
