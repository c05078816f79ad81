"""Text corpus preparation for language-model training: filtering, deduplication, redaction, scoring and packing.

Operators take DataFrames with a bigint `doc_id` and a string `text`, or conversation turns; `jobs` applies them to a
directory of tables. All operators treat null text as empty, handle duplicate rows as separate records, and accept
empty input.
"""

import sys

from mailframe.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
