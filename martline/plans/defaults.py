"""Report parameters used when a caller gives none.

They describe the dashboard's opening view: the last day of the two-week
sample feed, the seven days before it, and a product keyword.
"""

DAY = "2025-06-15"
AS_OF = "2025-06-16"
DAYS = 7
NUM = 7
KEYWORD = "Red"
PAGE_NO = 1
PAGE_SIZE = 20
# Stored start offsets of a resumed reader: partition -> first offset to read.
REPLAY_START = {0: 1000, 1: 0, 3: 50_000}
