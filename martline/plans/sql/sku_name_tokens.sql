SELECT id, regexp_extract_all(lower(sku_name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS tokens FROM sku_info
