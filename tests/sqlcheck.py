"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

import math

import duckdb

TABLES = ("position_reports", "report_lines", "section_zones")


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def same_rows(a, b, rel_tol=1e-9):
    """Multiset equality, doubles compared with a relative tolerance."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(sorted(a, key=_key), sorted(b, key=_key)):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9):
                    if not (u is None and v is None):
                        return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
