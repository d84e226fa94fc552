"""The legacy string form of audience keys."""

from __future__ import annotations

from ..schema import AUDIENCE_KEY

# Prefixes of legacy key strings in the old key-value store.
SHOW_PREFIX = "ASS"
CLICK_PREFIX = "ASSClick"


def legacy_key(kind_sql: str, ids: list[str] = AUDIENCE_KEY) -> str:
    """``ASS`` (plus ``Click`` in the click namespace) then the four ids, no separator.

    Distinct id tuples can share a string, so it is for export only.
    """
    parts = ", ".join(f"coalesce({c}, '')" for c in ids)
    return (f"concat(CASE WHEN {kind_sql} = 'click' THEN '{CLICK_PREFIX}' "
            f"ELSE '{SHOW_PREFIX}' END, {parts})")


# Size parameter of the user sketches: 2^14 registers, about 0.8% error.
SKETCH_LG_K = 14
# The sketch skips empty strings, so every Uuid is sketched with a prefix
# and the empty Uuid counts as one user.
SKETCH_VALUE = "concat('u:', Uuid)"
