"""Reading history CSV files: text comes back as it was, and unsound records are set aside with their file."""

import datetime as dt

from gridcast.sources.history_files import import_history_files

# Lines made up for the test, some of them damaged on purpose.
GOOD = 'north,2021/1/2,sunny,-3,4\n" a,""b""\\ ",2021年1月3日,"rain\r\nthen snow",,7\nnorth,2021/1/2,sunny,-3,4\n,2021/01/04,,+1,\n'
BAD = "north,2021/1/5,sunny\nnorth,2021/2/30,sunny,1,2\nnorth,2021/1/6,sunny,1.5,2\nnorth,2021/1/7,sunny,1,99999999999\na,2021/1/8,b,1,2,3\n"


def expected(name):
    day = dt.date
    return [(name, None, day(2021, 1, 4), None, 1, None), (name, ' a,"b"\\ ', day(2021, 1, 3), "rain\r\nthen snow", None, 7),
            (name, "north", day(2021, 1, 2), "sunny", -3, 4), (name, "north", day(2021, 1, 2), "sunny", -3, 4)]


def test_files_in_named_folders(spark, tmp_path):
    for name, text in (("007", GOOD), ("x%2Fy.csv", BAD)):
        folder = tmp_path / "in" / f"source_file={name}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_bytes(text.encode())
    sound, rejected = import_history_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, sound.collect()), key=str) == sorted(expected("007"), key=str)
    found = {(r.source_file, r.text): r.reason for r in rejected.collect()}
    assert found == {
        ("x/y.csv", "north,2021/1/5,sunny"): "not five fields",
        ("x/y.csv", "north,2021/2/30,sunny,1,2"): "unparsable day",
        ("x/y.csv", "north,2021/1/6,sunny,1.5,2"): "temperature is no whole number",
        ("x/y.csv", "north,2021/1/7,sunny,1,99999999999"): "temperature is no whole number",
        ("x/y.csv", "a,2021/1/8,b,1,2,3"): "not five fields",
    }


def test_plain_files_are_named_by_their_path(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(GOOD.encode())
    sound, rejected = import_history_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rejected.isEmpty() and sound.count() == 4
    assert sound.first().source_file.endswith("/in/a.csv")
