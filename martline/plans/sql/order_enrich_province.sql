WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>
SELECT id, province_id, province_name, province_area_code, province_3166_2_code, province_iso_code FROM enriched_headers
