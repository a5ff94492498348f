-- Snapshot rows as text cells: decimals keep their scale, dates yyyy-MM-dd, timestamps UTC without fraction.
user_text AS (
  SELECT id, CAST(id AS VARCHAR) AS id_t, login_name, nick_name, name, phone_num, email, head_img, user_level,
         strftime(birthday, '%Y-%m-%d') AS birthday, gender,
         strftime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
         strftime(operate_time, '%Y-%m-%d %H:%M:%S') AS operate_time, status
  FROM user_info
),
user_cells AS (
  SELECT id, "column", value FROM (UNPIVOT user_text ON id_t, login_name, nick_name, name, phone_num, email, head_img,
                                    user_level, birthday, gender, create_time, operate_time, status
                                    INTO NAME "column" VALUE value)
),
province_text AS (
  SELECT id, CAST(id AS VARCHAR) AS id_t, name, region_id, area_code, iso_code, iso_3166_2 FROM base_province
),
province_cells AS (
  SELECT id, "column", value FROM (UNPIVOT province_text ON id_t, name, region_id, area_code, iso_code, iso_3166_2
                                    INTO NAME "column" VALUE value)
)
