import datetime


def norm(v):
    """Comparable form of a result value (floats rounded, structs as tuples)."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def as_bag(rows):
    return sorted(map(repr, rows))
