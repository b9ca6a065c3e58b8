"""Column statistics of snapshots, on values that are easily taken for each other."""

from __future__ import annotations

from snapledger.operators.profiling import column_stats


def test_exact_distinct_values(spark):
    ddl = ("state string, year smallint, token string, words string, size double, small float, "
           "n int, big bigint, flag boolean, day date, list array<string>")
    key = "'ny', 2020S, 't'"
    big = 2 ** 53
    rows = spark.sql(f"""select * from values
        ({key}, 'a',  0.0D, float('0.1'), 1, {big}L, true, date'2020-01-01', array('a, b')),
        ({key}, 'A', -0.0D, float('0.1'), 1, {big + 1}L, false, date'2020-01-02', array('a', 'b')),
        ({key}, '', double('nan'), null, null, {big}L, true, null, array()),
        ({key}, null, double('nan'), float('nan'), 0, null, null, null, array(null)),
        ({key}, 'a ', null, null, 0, null, null, null, null)
        """).toDF(*[part.split()[0] for part in ddl.split(", ")])
    columns = [(f.name, f.dataType.simpleString()) for f in rows.schema.fields[3:]]
    got = {r.column_name: (r.n_rows, r.n_null, r.n_distinct)
           for r in column_stats(rows, columns).collect()}
    assert got == {"words": (5, 1, 4), "size": (5, 1, 2), "small": (5, 2, 2), "n": (5, 1, 2),
                   "big": (5, 2, 2), "flag": (5, 2, 2), "day": (5, 3, 2), "list": (5, 1, 4)}
