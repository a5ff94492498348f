"""Archives keep ids of any size, also beside rows without one."""

import base64
import hashlib
from collections import defaultdict

from martline.llm import warc


def test_records_equal_a_plain_grouping(spark, scratch):
    big = 2 ** 60
    pages = [(big + 1, "u1", "same"), (big + 3, "u2", "same"), (None, "u3", "same"), (5, "u4", None), (7, "u5", ""),
             (9, "u6", "own é"), (None, "u7", "alone"), (big + 1, "u1", "same")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    last = defaultdict(list)
    for page_id, _, html in pages:
        last[html or ""].append(page_id)
    expected = []
    for page_id, url, html in pages:
        payload, known = (html or "").encode(), [i for i in last[html or ""] if i is not None]
        to = max(known) if known and page_id != max(known) else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, url, len(payload), digest, "response" if to is None else "revisit", to))
    found = [tuple(r) for r in warc.read_warc(spark, scratch).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
