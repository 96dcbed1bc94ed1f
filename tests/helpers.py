import math

import pandas as pd


def normalise(rows):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, float):
                t.append(None if math.isnan(v) else round(v, 6))
            elif v is pd.NaT:
                t.append(None)
            elif hasattr(v, "to_pydatetime"):
                t.append(v.to_pydatetime())
            else:
                t.append(v)
        out.append(tuple(t))
    return sorted(out, key=repr)
