"""Order-insensitive comparison of Spark results with plain-SQL results."""

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(spark_df):
    return [tuple(_norm(x) for x in r) for r in spark_df.collect()]


def sql_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, ordered=False):
    cur = con.execute(sql)
    sql_cols = [d[0] for d in cur.description]
    expected = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    assert spark_df.columns == sql_cols, (spark_df.columns, sql_cols)
    got = rows_of(spark_df)
    if ordered:
        assert got == expected
    else:
        c_got, c_exp = Counter(got), Counter(expected)
        missing = list((c_exp - c_got).elements())[:5]
        extra = list((c_got - c_exp).elements())[:5]
        assert c_got == c_exp, f"missing {missing} extra {extra} (got {len(got)}, expected {len(expected)})"
