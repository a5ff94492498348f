WITH <<change_rows>>, <<dims>>
SELECT id, name, region_id, area_code, iso_code, iso_3166_2 FROM provinces_current
