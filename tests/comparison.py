"""Folders to test on, and comparison of results."""

import math
import os


def dirs_with_odd(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _cell(v):
    if isinstance(v, list):
        return tuple(_cell(x) for x in v)
    return v


def _key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def same_rows(got, want, rel=1e-9, abs_=1e-9):
    """Order-free row comparison; floats compare within a tolerance."""
    g = sorted((tuple(_cell(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_cell(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    if not (x is None and y is None):
                        return False
            elif x != y:
                return False
    return True
