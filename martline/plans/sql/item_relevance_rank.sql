WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>
SELECT detail_id, round(score, 9) AS score, rank FROM ranked
