"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A caption signals a paid partnership when it contains one of these phrases,
# anywhere, in any case. (?iu) makes the match Unicode case-insensitive, so the
# long s in "ſponsored" matches too.
COLLAB_PATTERN = "(?iu)sponsor|commercial partner"

# Follower counts stored as text must look like a plain decimal number
# ('3260', '1682.0', '8728.7'), surrounding spaces allowed.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Follower bands of the baseline segmentation (upper bounds are inclusive).
MAINSTREAM_MAX_FOLLOWERS = 12_000
TRENDY_MAX_FOLLOWERS = 40_000

# Author-level collab segment: share of labelled images with a collab caption.
COLLAB_SHARE_THRESHOLD = 0.95

# Sport segment bounds on the share of sport-flagged labelled images.
SPORT_LOW_MAX = 1.0 / 3.0
SPORT_HIGH_MIN = 2.0 / 3.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing; turn it into null so comparisons and coalesce skip it."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_number(text: str | Column) -> Column:
    """Read a follower count stored as text ('3260', '1682.0') as a double.

    Text that is not a plain decimal number gives null rather than failing
    the job.
    """
    trimmed = F.trim(col(text))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.cast("double"))


def is_collab_caption(caption: str | Column) -> Column:
    """1 when the caption signals a paid partnership, else 0 (null caption: 0)."""
    return F.coalesce(col(caption).rlike(COLLAB_PATTERN), F.lit(False)).cast("int")


def follower_segment(followers: str | Column) -> Column:
    """MAINSTREAM up to 12,000, TRENDY up to 40,000, EDGY above; null stays null."""
    f = col(followers)
    return (
        F.when(f <= MAINSTREAM_MAX_FOLLOWERS, F.lit("MAINSTREAM"))
        .when(f <= TRENDY_MAX_FOLLOWERS, F.lit("TRENDY"))
        .when(f > TRENDY_MAX_FOLLOWERS, F.lit("EDGY"))
    )


def collab_segment(share: str | Column) -> Column:
    """1 when nearly all labelled images carry a partnership caption, else 0."""
    return F.when(col(share) >= COLLAB_SHARE_THRESHOLD, F.lit(1)).otherwise(F.lit(0))


def sport_segment(share: str | Column) -> Column:
    """NONE at 0, LOW up to 1/3, HIGH from 2/3, MEDIUM otherwise (null included)."""
    s = col(share)
    return (
        F.when(s == 0.0, F.lit("NONE"))
        .when((s > 0.0) & (s <= F.lit(SPORT_LOW_MAX)), F.lit("LOW"))
        .when(s >= F.lit(SPORT_HIGH_MIN), F.lit("HIGH"))
        .otherwise(F.lit("MEDIUM"))
    )


def month_bucket(ts: str | Column) -> Column:
    """Calendar month 'yyyy-MM' of a timestamp as stored (no time-zone shift)."""
    return F.date_format(col(ts).cast("timestamp_ntz"), "yyyy-MM")


def share(numerator: str | Column, denominator: str | Column, default: float | None = 0.0) -> Column:
    """numerator / denominator as a double; ``default`` when the denominator is 0 or null."""
    ratio = F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def item_name(type_col: str | Column = "TYPE", label_col: str | Column = "LABEL_NAME") -> Column:
    """A label's identity as one string, 'TYPE:LABEL_NAME'."""
    return F.concat(col(type_col), F.lit(":"), col(label_col))


def is_valid_item(type_col: str | Column = "TYPE", label_col: str | Column = "LABEL_NAME") -> Column:
    """Non-null type and non-null, non-empty label."""
    return col(type_col).isNotNull() & col(label_col).isNotNull() & (col(label_col) != "")
