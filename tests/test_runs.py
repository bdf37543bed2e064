"""CSV tables are an exact round trip, for texts made up to break them."""

from memberlapse.sources import runs

TEXTS = [None, "", " ", "007", " both ends ", "a,b", 'say "yes"', '"', '""', "\\", "\\N", "\\\\N", "N", "back\\\"slash", "two\nlines", "carriage\r\nreturn",
         "\r", "tab\t", "é ж 漢 🙂", "null", "NULL", "#comment", "trailing\\", "'", "\n"]


def test_csv_round_trip(spark, tmp_path):
    numbers = [None, 0.1 + 0.2, -1e-300, 1.7976931348623157e308, 3.0]
    rows = [(f"{i:03d}", text, TEXTS[-1 - i], numbers[i % 5], None if i % 3 else 2**62 + i) for i, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "id string, a string, b string, x double, n long").repartition(3)
    runs.write_csv(frame, str(tmp_path / "table"))
    found = runs.read_csv(spark, str(tmp_path / "table"), frame.schema)
    assert sorted(map(tuple, found.collect())) == rows
