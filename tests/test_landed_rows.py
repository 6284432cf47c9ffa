"""Rows read back from landing files: each once, and shuffled only where one was delivered again."""

from tallyscope.streaming.cycles import rows_of_landed_files


def test_rows_delivered_again_are_read_once(spark, scratch, capsys):
    # Made-up sheet rows; the second delivery repeats one row of b.xlsx.
    first = [("a.xlsx", "Sheet", 1, "5"), ("a.xlsx", "Sheet", 2, "6"), ("b.xlsx", "Sheet", 1, "7"), ("c.xlsx", "Sheet", 1, "8")]
    second = [("b.xlsx", "Sheet", 1, "7"), ("b.xlsx", "Sheet", 2, "7")]
    schema = "source_file string, sheet_name string, row_no long, active_month string"
    landed = []
    for name, rows in (("first", first), ("second", second)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
        landed += [(file, f"{scratch}/{name}") for file in sorted({r[0] for r in rows})]
    parts = spark.createDataFrame(landed, "file_path string, landing_file string")

    def read(*names):
        files = spark.createDataFrame([(n,) for n in names], "file_path string")
        return rows_of_landed_files(spark, spark.createDataFrame([], schema).schema, parts, files)

    assert sorted(map(tuple, read("a.xlsx", "b.xlsx").collect())) == sorted(first[:3] + second[1:])
    once = read("a.xlsx")
    assert sorted(map(tuple, once.collect())) == first[:2]
    once.explain()
    assert "Aggregate" not in capsys.readouterr().out
