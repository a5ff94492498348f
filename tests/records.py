"""Build small stream tables by hand for edge-case tests."""

from __future__ import annotations

import datetime
import json

from martline.schemas import STREAM_RECORD

T0 = datetime.datetime(2025, 6, 2, 0, 0, 0)


def records(spark, values, topic="ODS_BASE_LOG", partition=0, start_offset=0):
    """One stream record per value, at consecutive offsets of one partition."""
    rows = []
    for i, v in enumerate(values):
        text = v if (v is None or isinstance(v, str)) else json.dumps(v, ensure_ascii=False)
        rows.append((topic, partition, start_offset + i, T0 + datetime.timedelta(seconds=i), None, text))
    return spark.createDataFrame(rows, STREAM_RECORD)


def page_log(mid, ts, page=None, **common):
    """A page log; ``page=None`` leaves the page object out (a start or crash log)."""
    log = {"common": {"mid": mid, **common}, "ts": ts}
    if page is not None:
        log["page"] = page
    return log


def envelope(table, op, rows, es=1_748_822_400_000, pk="id"):
    return {"data": rows, "table": table, "type": op, "pkNames": [pk], "es": es, "isDdl": False}
