"""Display codes of master rows and documents, and reading them back.

A code is a prefix, a dash and the row's running number zero-padded to six digits.
Longer numbers are printed whole, never cut.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_code(prefix: str, seq: Column | str) -> Column:
    """``prefix-000042``; null when the running number is null."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    return F.when(seq.isNotNull(), F.format_string(f"{prefix}-%06d", seq.cast("bigint")))


def strip_prefix(text: Column | str, prefix: str) -> Column:
    """Remove the longest leading part of ``prefix`` that the text starts with, ignoring case.

    With prefix ``PO-``: ``po-12`` and ``P12`` give ``12``; ``X12`` stays ``X12``.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = [re.escape(prefix[:n]) for n in range(len(prefix), 0, -1)]
    pattern = "(?i)^(?:" + "|".join(parts) + ")"
    return F.regexp_replace(text, pattern, "")
