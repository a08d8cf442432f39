import os

import pytest

from tablecraft.plans import people
from tablecraft.sources import files
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_people_csv_roundtrip_is_exact(spark, which):
    base = os.path.join(data_root(), which)
    assert_same_rows(people.people_csv_roundtrip(spark, base), base, people.PEOPLE_CSV_ROUNDTRIP_SQL)


def test_csv_keeps_awkward_strings(spark, tmp_path):
    # Made-up names exercising quoting, blanks, tabs, newlines, null and empty.
    rows = [(1, ' "Ann", x ', None), (2, "tab\there\nnew", ""), (3, "Zoë  ", "a,b")]
    df = spark.createDataFrame(rows, "id bigint, name string, occ string")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "id bigint, name string, occ string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_lines_roundtrip(spark, tmp_path):
    df = spark.createDataFrame([("a b",), ("",), ("ü",)], "value string")
    path = str(tmp_path / "txt")
    files.write_lines(df, "value", path)
    assert sorted(r.value for r in files.read_lines(spark, path).collect()) == ["", "a b", "ü"]
