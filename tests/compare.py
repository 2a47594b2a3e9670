"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def same_rows(left, right, rel=1e-9, abs_=1e-9) -> tuple[bool, str]:
    a = sorted(([_norm(v) for v in r] for r in left), key=_key)
    b = sorted(([_norm(v) for v in r] for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        return False, f"{ra} vs {rb}"
                elif not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_):
                    return False, f"{ra} vs {rb}"
            elif va != vb:
                return False, f"{ra} vs {rb}"
    return True, ""
