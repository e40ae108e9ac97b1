"""Compare a Spark result with equivalent SQL run in DuckDB over the same tables.

Rows are matched after sorting on a coarsely rounded key; numbers then must
agree to a relative and absolute tolerance of 1e-9, because the two engines
add floating-point values in different orders.
"""

import math

import duckdb

TABLES = ("anime", "anime_meta", "anime_ratings", "user_meta")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plain(v):
    return v.item() if hasattr(v, "item") else v


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) and not math.isnan(v) else v for v in row))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_plain(r[c]) for c in cols) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_plain(v) for v in row) for row in cur.fetchall()), key=_sort_key)


SPARK_OF_DUCK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                 "BOOLEAN": "boolean", "FLOAT": "float", "DATE": "date"}


def assert_same_types(df, con, sql):
    cur = con.execute(f"DESCRIBE {sql}")
    duck_types = [SPARK_OF_DUCK.get(r[1], r[1]) for r in cur.fetchall()]
    assert [t for _, t in df.dtypes] == duck_types, (df.dtypes, duck_types)


def assert_same(df, con, sql):
    assert_same_types(df, con, sql)
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_sql(con, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
