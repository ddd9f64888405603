"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb

TABLES = ("annotations", "emoji_answers", "head_weights", "model_weights", "model_heads", "prompts")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    if isinstance(v, dict):
        return {k: normal(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [normal(x) for x in v]
    if hasattr(v, "asDict"):
        return normal(v.asDict())
    return v


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_rows: Sequence, columns: Sequence[str], duck: tuple[list[str], list[tuple]], key: Sequence[str]):
    """Returns a list of problems (empty when both row sets agree)."""
    dcols, drows = duck
    problems = []
    if [c.lower() for c in dcols] != [c.lower() for c in columns]:
        problems.append(f"columns differ: spark {list(columns)} duckdb {dcols}")
        return problems
    kidx = [list(columns).index(k) for k in key]
    left = {}
    for r in spark_rows:
        vals = [normal(v) for v in r]
        left.setdefault(tuple(str(vals[i]) for i in kidx), []).append(vals)
    right = {}
    for r in drows:
        vals = [normal(v) for v in r]
        right.setdefault(tuple(str(vals[i]) for i in kidx), []).append(vals)
    if len(spark_rows) != len(drows):
        problems.append(f"row counts differ: spark {len(spark_rows)} duckdb {len(drows)}")
    missing = set(right) - set(left)
    extra = set(left) - set(right)
    if missing:
        problems.append(f"{len(missing)} keys only in duckdb, e.g. {sorted(missing)[:3]}")
    if extra:
        problems.append(f"{len(extra)} keys only in spark, e.g. {sorted(extra)[:3]}")
    bad = []
    for k in set(left) & set(right):
        if len(left[k]) != 1 or len(right[k]) != 1:
            bad.append((k, "key repeated"))
            continue
        if not close(left[k][0], right[k][0]):
            bad.append((k, left[k][0], right[k][0]))
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. {str(bad[:2])[:800]}")
    return problems
